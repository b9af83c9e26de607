"""Plans that load tables from source into the bronze, silver and gold layers."""
