"""Models fitted to the postings: pay, categories, job families and demand."""
