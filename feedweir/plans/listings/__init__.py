"""The daily call list and the market and outreach reports, from pending listings and call notes."""
