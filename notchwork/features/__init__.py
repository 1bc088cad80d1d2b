"""Feature engineering for profiles, filings and news, with state that is fitted once and reused."""
