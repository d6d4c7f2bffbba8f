"""Jobs: what games sold and what customers ordered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table


def order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of the lines of each order."""
    lines = table(spark, data_dir, "order_items")
    return lines.groupBy("order_id").agg(F.sum(F.col("quantity").cast("long") * F.col("price")).alias("order_value"))


def or_zero(name: str, kind: str = "bigint") -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)


def seats_on_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seat of every game once, with the status and price of its latest row as ``last``."""
    return table(spark, data_dir, "game_seats").groupBy("game_id", "seat_id").agg(
        F.max_by(F.struct("status", "price"), F.struct("updated_at", "game_seat_id")).alias("last"))


def season_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats sold, seat revenue, orders and order revenue of every game.

    Seats and orders are summed apart before they meet, so neither multiplies the other. A seat
    listed twice for a game counts with its latest row; canceled and refunded orders don't count.
    """
    listed = seats_on_offer(spark, data_dir)
    sold = F.col("last.status") == "SOLD"
    seats = listed.groupBy("game_id").agg(F.count("*").alias("seats"), F.count(F.when(sold, 1)).alias("sold_seats"),
                                          F.sum(F.when(sold, F.col("last.price"))).alias("seat_revenue"))
    live = F.coalesce(~F.col("status").isin("CANCELED", "REFUNDED"), F.lit(True))
    orders = (table(spark, data_dir, "ticket_orders").filter(live).join(order_values(spark, data_dir), "order_id", "left")
              .groupBy("game_id").agg(F.count("*").alias("orders"), F.sum("order_value").alias("order_revenue")))
    return (table(spark, data_dir, "games").select("game_id").join(seats, "game_id", "left").join(orders, "game_id", "left")
            .select("game_id", or_zero("seats"), or_zero("sold_seats"), or_zero("seat_revenue", "decimal(22,2)"),
                    or_zero("orders"), or_zero("order_revenue")))


def section_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats on offer, seats sold and revenue by venue, section and month, with subtotals.

    The seats are first summed to one row per venue, section and month, and the subtotals are taken from
    those few rows. A null venue, section or month is a group like any other."""
    games = table(spark, data_dir, "games").select("game_id", "stadium_id", F.trunc("game_start_time", "month").alias("month"))
    sections = table(spark, data_dir, "seats").select("seat_id", "section_id")
    sold = F.col("last.status") == "SOLD"
    groups = (seats_on_offer(spark, data_dir).join(games, "game_id").join(sections, "seat_id", "left")
              .groupBy("stadium_id", "section_id", "month")
              .agg(F.count("*").alias("n"), F.count(F.when(sold, 1)).alias("n_sold"), F.sum(F.when(sold, F.col("last.price"))).alias("paid")))
    totals = groups.rollup("stadium_id", "section_id", "month").agg(
        F.grouping_id().alias("folded"), F.sum("n").alias("seats"), F.sum("n_sold").alias("sold_seats"), F.sum("paid").alias("revenue"))
    # One bit for each column that a row sums over, the month's being the lowest.
    level = F.when(F.col("folded") == 0, "month").when(F.col("folded") == 1, "section").when(F.col("folded") == 3, "stadium").otherwise("total")
    return totals.select(level.alias("level"), "stadium_id", "section_id", "month", "seats", "sold_seats",
                         or_zero("revenue", "decimal(22,2)"))


def customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each customer, whose accounts share an email address but for case and outer
    spaces, with all their orders; orders without an account form one more row."""
    users = table(spark, data_dir, "users").withColumn("email", F.lower(F.trim("email")))
    customers = users.groupBy("email").agg(
        F.min("user_id").alias("user_id"), F.count("*").alias("accounts"),
        F.min_by("role", "user_id").alias("role"), F.min_by("status", "user_id").alias("status"))
    orders = (table(spark, data_dir, "ticket_orders").join(order_values(spark, data_dir), "order_id", "left")
              .groupBy("user_id").agg(F.count("*").alias("orders"), F.sum("order_value").alias("order_value"),
                                      F.max("created_at").alias("last_order_at"))
              .join(users.select("user_id", "email"), "user_id", "left").groupBy("email")
              .agg(F.sum("orders").alias("orders"), F.sum("order_value").alias("order_value"), F.max("last_order_at").alias("last_order_at")))
    met = customers.withColumnRenamed("email", "own").join(orders, F.col("own").eqNullSafe(F.col("email")), "full")
    return met.select(F.coalesce("own", "email").alias("email"), "user_id", or_zero("accounts"), "role", "status",
                      or_zero("orders"), or_zero("order_value"), "last_order_at")


def account_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email, role and status of every account in id order."""
    return table(spark, data_dir, "users").orderBy("user_id").select("user_id", "email", "role", "status")
