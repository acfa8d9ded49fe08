"""Business rules as native Spark column expressions. Input columns are passed by name."""
