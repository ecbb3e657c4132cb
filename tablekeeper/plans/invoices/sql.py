"""The invoice results in DuckDB's SQL, written for clarity rather than scale. The tests compare the two."""

UNRETURNED_PURCHASES = """
SELECT DISTINCT invoice_number, customer_number, invoice_amount, invoice_date
FROM invoices WHERE coalesce(rma_number, 0) = 0"""
