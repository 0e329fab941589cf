"""A/B experiment analysis: reported results, impact in production logs and overlap detection."""
