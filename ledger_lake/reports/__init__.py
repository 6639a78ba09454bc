"""Management and customer reports over the star schema and the cleansed tables."""
