"""Main-text extraction from web pages using wrapper induction."""
