"""The data model: transformations from the feeds to the silver and gold tables, and the job that writes them."""
