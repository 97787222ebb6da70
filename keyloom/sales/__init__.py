"""The sales model: table definitions and the transformations that load flat sales and customer records into them."""
