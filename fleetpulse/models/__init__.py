"""Models fitted with Spark aggregations. Only a small set of parameters is collected to the driver."""
