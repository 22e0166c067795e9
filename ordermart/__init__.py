"""An order data mart on Apache Spark that builds history tables and a star schema from JSON feeds."""
