"""orderlake: order analytics on Apache Spark.

Landing feeds of users, products, orders and order lines are loaded into bronze
tables, cleaned and joined into silver tables, modelled as a small star schema
(two dimensions around an order fact) and summarised in reports.  Everything is a
DataFrame function; streaming jobs reuse the same functions over streaming input.
"""

__version__ = "0.1.0"
