"""Statistical models of transactions and customers, using Spark for features and training."""
