"""Analytics for diagnosing stock mismatches and planning recounts."""
