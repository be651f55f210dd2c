"""Reading the order topic and the tables around it."""
