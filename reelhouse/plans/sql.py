"""SQL fragments shared by the reference SQL of several queries.

The reference SQL states each query's result in plain DuckDB/ANSI SQL over the
source tables (registered under their own names); tests compare the Spark
plans with it.
"""

# Current version of each rental: the row with the greatest last_update.
CURRENT_RENTALS_CTE = """cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
)"""

# Each payment once: rows with equal payment_id are identical copies.
UNIQUE_PAYMENTS_CTE = """pay AS (SELECT DISTINCT * FROM payment)"""

# Copies that a current rental holds out.
OPEN_COPIES_CTE = """open_inv AS (
  SELECT DISTINCT inventory_id FROM cur WHERE return_date IS NULL
)"""
