"""DataFrame operators: account loading, populations, summaries, attribution, quality, referrals."""
