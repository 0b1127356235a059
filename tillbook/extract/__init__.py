"""Store-side extraction: select, clean and batch the rows that are pending sync."""
