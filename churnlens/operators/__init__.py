"""DataFrame -> DataFrame building blocks of the billing and churn jobs."""
