"""Reports on the property market, built on the star schema and the cleaned feeds."""
