"""Turn captured business-register pages into nested company records with Apache Spark."""
