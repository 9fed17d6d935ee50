"""Business jobs: staging, curated tables, reports and the refresh."""
