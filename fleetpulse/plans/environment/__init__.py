"""Fleet temperature, voltage and activity."""
