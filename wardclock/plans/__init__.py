"""The data model as DataFrame transformations: staging, star schema, quality checks and audits."""
