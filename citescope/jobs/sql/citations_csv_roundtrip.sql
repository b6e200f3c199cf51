-- The stored citations after a trip through CSV, which loses nothing but the difference of empty and null.
SELECT nullif(COLUMNS(*), '') AS "\0" FROM stored_citations
