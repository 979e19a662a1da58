"""Reports implemented as DataFrame transformations. Monetary amounts keep their decimal type."""
