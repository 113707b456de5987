"""Load plans: staging, the five star schema tables, maintenance and the analyst export."""
