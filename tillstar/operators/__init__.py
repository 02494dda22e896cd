"""DataFrame -> DataFrame building blocks of the warehouse load and the reports."""
