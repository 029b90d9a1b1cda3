"""DataFrame-to-DataFrame jobs over filings, pages and documents."""
