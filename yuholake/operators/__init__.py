"""DataFrame -> DataFrame operators: filings, revenue, growth joins, screens, reports, quality, listings."""
