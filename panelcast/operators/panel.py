"""Dense weekly panels of event counts per region and category.

The only operator here that touches event rows is :func:`daily_cube`, one
partial-aggregated shuffle from events to counts per (date, region,
category). The region, category and date dimensions, the grids and the
weekly counts all derive from that cube, whose size is bounded by the
calendar, the region domain and the number of category values rather than
by the number of events. Dimensions are broadcast only where their size is
bounded that way (the top-k categories, a smallint region domain, a fixed
date window).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import label, week_label, yearweek
from panelcast.operators.partitioning import spread


@dataclass(frozen=True)
class PanelConfig:
    """Parameters of the weekly panel and the splits drawn from it."""

    start: str = "2002-05-05"        # first day kept (a Sunday; earlier data is incomplete)
    end: str = "2023-07-16"          # first day dropped (the last week is partial)
    top_k: int = 12                  # number of most frequent categories kept
    valid_from: str = "2023-01-20"   # rows dated on or after this are validation rows
    seed: int = 17
    train_share: float = 0.667


def daily_cube(events: DataFrame, date: str, region: str, category: str) -> DataFrame:
    """Event counts per (date, region, category); NULL keys form their own groups."""
    return (events.groupBy(F.col(date).alias("Date"), F.col(region).alias("Ward"),
                           F.col(category).alias("Primary_Type"))
            .agg(F.count(F.lit(1)).alias("N")))


def top_categories(counts: DataFrame, category: str, k: int, count_col: str = "N") -> DataFrame:
    """The k most frequent values, ties by value ascending, with 1-based rank ``id``.

    ``counts`` holds (category, count) pieces and may repeat a category; they
    are summed first. The result has at most k rows.
    """
    totals = counts.groupBy(category).agg(F.sum(count_col).cast("long").alias("N_records"))
    top = totals.orderBy(F.col("N_records").desc(), F.col(category).asc()).limit(k)
    rank = Window.orderBy(F.col("N_records").desc(), F.col(category).asc())
    return top.withColumn("id", F.row_number().over(rank).cast("long"))


def ranked_regions(counts: DataFrame, region: str, count_col: str = "N",
                   exclude: int = 0) -> DataFrame:
    """Every region except NULL and the sentinel, by count descending, with rank ``id``.

    Regions are a smallint domain, so this has at most a few thousand rows.
    """
    totals = (counts.where(F.col(region).isNotNull() & (F.col(region) != exclude))
              .groupBy(region).agg(F.sum(count_col).cast("long").alias("N_records")))
    rank = Window.orderBy(F.col("N_records").desc(), F.col(region).asc())
    return totals.withColumn("id", F.row_number().over(rank).cast("long"))


def date_spine(dates: DataFrame, date: str, start: str, end: str) -> DataFrame:
    """Distinct observed dates in [start, end), numbered ``id`` in date order."""
    spine = (dates.where((F.col(date) >= F.lit(start).cast("date"))
                         & (F.col(date) < F.lit(end).cast("date")))
             .select(F.col(date).alias("Date")).distinct())
    return spine.withColumn("id", F.row_number().over(Window.orderBy("Date")).cast("long"))


def _ranked(df: DataFrame, col: str, rank_name: str) -> DataFrame:
    w = Window.orderBy(col)
    return (df.select(col).distinct()
            .withColumn(rank_name, F.row_number().over(w).cast("long"))
            .withColumn(rank_name.replace("rank", "size"), F.count(F.lit(1)).over(Window.partitionBy())))


def _grid_dims(spine: DataFrame, regions: DataFrame, categories: DataFrame):
    d = spine.select("Date", F.col("id").alias("_d_rank"))
    w = _ranked(regions.select(F.col("Ward")), "Ward", "_w_rank")
    c = _ranked(categories.select(F.col("Primary_Type")), "Primary_Type", "_c_rank")
    return d, w, c


def _grid_id(d_rank: Column) -> Column:
    return ((d_rank - 1) * F.col("_w_size") * F.col("_c_size")
            + (F.col("_w_rank") - 1) * F.col("_c_size") + F.col("_c_rank")).cast("long")


def dense_grid(spine: DataFrame, regions: DataFrame, categories: DataFrame) -> DataFrame:
    """Every date x region x category, ``id`` ranked by (Date, Ward, Primary_Type).

    The id is computed from the three dimension ranks, so the product is
    never sorted. Region and category dimensions are broadcast: their sizes
    are bounded by the smallint domain and by k.
    """
    d, w, c = _grid_dims(spine, regions, categories)
    # The date side comes out of a single-partition ranking; spread it so the
    # product is generated by every core rather than one task.
    d = spread(d, "Date")
    return (d.crossJoin(F.broadcast(w)).crossJoin(F.broadcast(c))
            .select("Date", "Ward", "Primary_Type", _grid_id(F.col("_d_rank")).alias("id")))


def weekly_grid(spine: DataFrame, regions: DataFrame, categories: DataFrame) -> DataFrame:
    """The daily grid rolled up to Sunday weeks, without building the daily grid.

    Per (Yearweek, Ward, Primary_Type): ID is the smallest daily grid id,
    which belongs to the week's earliest date; Date is that date, Year its
    year and Week the year-week modulo 100.
    """
    d, w, c = _grid_dims(spine, regions, categories)
    weeks = (d.groupBy(yearweek("Date").alias("Yearweek"))
             .agg(F.min("Date").alias("Date"), F.min("_d_rank").alias("_d_rank")))
    weeks = spread(weeks, "Yearweek")
    return (weeks.crossJoin(F.broadcast(w)).crossJoin(F.broadcast(c))
            .select(_grid_id(F.col("_d_rank")).alias("ID"), "Date",
                    F.year("Date").alias("Year"), (F.col("Yearweek") % 100).alias("Week"),
                    "Yearweek", "Ward", "Primary_Type"))


def weekly_cube_counts(cube: DataFrame, spine: DataFrame, regions: DataFrame,
                       categories: DataFrame) -> DataFrame:
    """Counts per (Yearweek, Ward, Primary_Type) of cube cells inside the grid."""
    inside = (cube.join(F.broadcast(spine.select("Date")), "Date", "left_semi")
              .join(F.broadcast(regions.select("Ward")), "Ward", "left_semi")
              .join(F.broadcast(categories.select("Primary_Type")), "Primary_Type", "left_semi"))
    return (inside.groupBy(yearweek("Date").alias("Yearweek"), "Ward", "Primary_Type")
            .agg(F.sum("N").cast("long").alias("N_events")))


def zero_fill(grid: DataFrame, counts: DataFrame) -> DataFrame:
    """Left-join weekly counts onto the weekly grid; absent cells count 0.

    Text labels make Year, Week and Ward categorical for model training.
    """
    keys = ["Yearweek", "Ward", "Primary_Type"]
    joined = grid.join(counts.select(*keys, "N_events"), keys, "left")
    return joined.select(
        "ID", "Date", F.col("Year").cast("string").alias("Year"), label("Week").alias("Week"),
        "Yearweek", label("Ward").alias("Ward"), "Primary_Type",
        F.coalesce(F.col("N_events"), F.lit(0)).cast("long").alias("N_current"))


def lead_lag_features(filled: DataFrame, keys: list[str], order: str = "Date",
                      value: str = "N_current") -> DataFrame:
    """Add next and previous period values; drop rows lacking either.

    ``N_change = N_current - N_previous``. The window is partitioned by the
    series keys, so each task holds whole series, each bounded by the number
    of weeks in the window.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    with_edges = (filled.withColumn("N_next", F.lead(value, 1).over(w))
                  .withColumn("N_previous", F.lag(value, 1).over(w)))
    return (with_edges.where(F.col("N_next").isNotNull() & F.col("N_previous").isNotNull())
            .select("ID", "Date", "Year", "Week", "Ward", "Primary_Type",
                    (F.col(value) - F.col("N_previous")).cast("long").alias("N_change"),
                    F.col(value).cast("long").alias("N_current"),
                    F.col("N_next").cast("long").alias("N_next")))


def week_text(yw: str | Column) -> Column:
    return week_label(yw)
