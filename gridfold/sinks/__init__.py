"""Writers for tables, CSV datasets, reports and the serving database."""
