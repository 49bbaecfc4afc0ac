"""Registry cleaning, the licensing summary and their CSV extracts."""
