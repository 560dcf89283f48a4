"""Reports on book sales and their join with the catalogue.

The join key is the exact title, which is not unique on either side, so a plain join fans out and
can be heavily skewed by one best seller. Only the row-level listing needs the full join. Every
other report pre-aggregates each side by title and then weights one by the other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    ceil,
    col,
    count,
    count_distinct,
    desc,
    equal_null,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyshed.functions.parse import us_date
from tallyshed.operators.dimensions import join_dimension
from tallyshed.operators.numbering import with_row_ids
from tallyshed.operators.projection import with_pushdown_barrier
from tallyshed.operators.quantiles import medians, values_at_ranks
from tallyshed.operators.reports import top_k_per_group
from tallyshed.operators.skew import find_hot_keys, lookup_join, many_to_many_join
from tallyshed.workspace import materialize

PERCENTILES = (25, 50, 75, 90, 99)
# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def count_editions(books: DataFrame, *by: str) -> DataFrame:
    """Count catalogue rows as `book_rows`, grouped by title and any additional columns."""
    titled_books = books.filter(isnotnull("title"))
    return titled_books.groupBy("title", *by).agg(count("*").alias("book_rows"))


def aggregate_sales(sales: DataFrame, *by: Column | str) -> DataFrame:
    """Compute `sale_count` and `revenue` per group. Null-price sales count but add no revenue."""
    return sales.groupBy(*by).agg(
        count("*").alias("sale_count"), F.sum("price").alias("revenue")
    )


def filter_valid_dates(sales: DataFrame) -> DataFrame:
    """Return the sales with a valid date, adding the parsed date as `sale_day`."""
    parsed = with_pushdown_barrier(sales, "sale_day", us_date(col("sale_date")))
    return parsed.filter(isnotnull("sale_day"))


def filter_by_catalogue(
    df: DataFrame, books: DataFrame, listed: bool = True
) -> DataFrame:
    """Filter per-title aggregates to titles in the catalogue, or absent from it if not `listed`.

    Uses an outer join because Spark may push a semi or anti join below the aggregation, which
    would shuffle every sale of a best seller to one task. Outer joins are not pushed down.
    """
    joined = df.join(count_editions(books), "title", "left")
    predicate = isnotnull("book_rows") if listed else isnull("book_rows")
    return joined.filter(predicate).select(*df.columns)


def join_prices_and_places(
    books: DataFrame, sales: DataFrame, *book_columns: str
) -> DataFrame:
    """Return the price and place of every sale, once per catalogue row matching its title."""
    titled_sales = sales.filter(isnotnull("title")).select("title", "price", "place")
    titled_books = books.filter(isnotnull("title")).select("title", *book_columns)
    return many_to_many_join(titled_sales, titled_books, ["title"])


def compute_joined_totals(
    edition_counts: DataFrame, sales: DataFrame, by: str = "genre"
) -> DataFrame:
    """Aggregate the joined rows by a book column, given `count_editions(books, by)`.

    Totals from separate batches of sales can be combined with `merge_totals`.
    """
    title_totals = sales.groupBy("title").agg(
        count("*").alias("pair_count"),
        count("price").alias("sale_count"),
        F.sum("price").cast("decimal(38,0)").alias("price_sum"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    additive_columns = ("pair_count", "sale_count", "price_sum")
    weighted_columns = {name: col(name) * col("book_rows") for name in additive_columns}
    return merge_totals(
        edition_counts.join(title_totals, "title").withColumns(weighted_columns), by
    )


def merge_totals(totals: DataFrame, by: str = "genre") -> DataFrame:
    """Merge partial totals into one row per group, with its mean price (null if it has no prices)."""
    return totals.groupBy(by).agg(
        F.sum("pair_count").alias("pair_count"),
        F.sum("sale_count").alias("sale_count"),
        F.sum("price_sum").alias("price_sum"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        try_divide(F.sum("price_sum").cast("double"), F.sum("sale_count")).alias(
            "avg_price"
        ),
    )


def compute_average_prices(
    books: DataFrame, sales: DataFrame, by: str = "genre"
) -> DataFrame:
    """Compute the mean price and count of priced sales over the joined rows, by a book column."""
    return compute_joined_totals(count_editions(books, by), sales, by).select(
        by, "avg_price", "sale_count"
    )


def price_extremes(books: DataFrame, sales: DataFrame, *by: str) -> DataFrame:
    """Find the minimum and maximum (price, title) sold, overall or per group of sales.

    Null prices sort first. Without `by`, one row is returned even if no sale matches a book.
    """
    all_priced = count("price") == count("*")
    price_ranges = sales.groupBy("title", *by).agg(
        when(all_priced, F.min("price")).alias("low"), F.max("price").alias("high")
    )
    min_sale = F.min(struct("low", "title"))
    max_sale = F.max(struct("high", "title"))
    matched = filter_by_catalogue(price_ranges, books)
    return matched.groupBy(*by).agg(
        min_sale["title"].alias("cheapest_title"),
        min_sale["low"].alias("cheapest_price"),
        max_sale["title"].alias("dearest_title"),
        max_sale["high"].alias("dearest_price"),
    )


def find_unsold_books(books: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the catalogue rows whose title has no sales."""
    return lookup_join(books, sales.select("title").distinct(), ["title"], "left_anti")


def assign_sale_ids(sales: DataFrame) -> DataFrame:
    """Add a consecutive `sale_id`, ordered by parsed date (nulls last), then by the other columns."""
    day = us_date(col("sale_date"))
    sort_keys = [asc_nulls_last("day"), "title", "place", "price", "sale_date"]
    return with_row_ids(sales.withColumn("day", day), "sale_id", sort_keys).drop("day")


def compute_genre_monthly_revenue(books: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute revenue per genre and calendar month, with month-over-month change and running total.

    A sale counts once under each genre of its title, regardless of the number of editions.
    """
    month = trunc("sale_day", "month").alias("month_start")
    title_totals = aggregate_sales(
        filter_valid_dates(sales.filter(isnotnull("price"))), "title", month
    )
    monthly_totals = (
        title_totals.join(count_editions(books, "genre"), "title")
        .groupBy("genre", "month_start")
        .agg(F.sum("sale_count").alias("sale_count"), F.sum("revenue").alias("revenue"))
    )
    # Each genre has one row per month here, so window partitions stay small.
    window = Window.partitionBy("genre").orderBy("month_start")
    is_consecutive = add_months(lag("month_start").over(window), 1) == col(
        "month_start"
    )
    return monthly_totals.withColumns(
        {
            "revenue_change": when(
                is_consecutive, col("revenue") - lag("revenue").over(window)
            ),
            "running_revenue": F.sum("revenue").over(window),
        }
    )


def place_top_titles(books: DataFrame, sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top catalogue titles by revenue in each shop."""
    title_totals = aggregate_sales(sales.filter(isnotnull("price")), "place", "title")
    matched = filter_by_catalogue(title_totals, books)
    top_titles = top_k_per_group(matched, "place", [desc("revenue"), "title"], limit)
    return top_titles.select("place", "rank_no", "title", "sale_count", "revenue")


def summarise_authors(books: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute catalogue and sales metrics per author, counting each sale once per author."""
    title_stats = books.groupBy("author", "title").agg(
        count("*").alias("book_rows"),
        F.sum("rating").alias("rating_sum"),
        count("rating").alias("ratings"),
    )
    catalogue_stats = title_stats.groupBy("author").agg(
        F.sum("book_rows").alias("book_rows"),
        count("title").alias("title_count"),
        try_divide(F.sum("rating_sum"), F.sum("ratings")).alias("avg_rating"),
    )
    author_titles = title_stats.select(col("author").alias("seller"), "title").filter(
        isnotnull("title")
    )
    place_totals = aggregate_sales(sales, "title", "place")
    sales_stats = (
        lookup_join(
            author_titles,
            place_totals,
            ["title"],
            spread_by="seller",
            splits=find_hot_keys(books, ["title"]),
        )
        .groupBy("seller")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.sum("revenue").alias("revenue"),
            count_distinct("place").alias("place_count"),
        )
    )
    summary = catalogue_stats.join(
        sales_stats, equal_null("author", "seller"), "left"
    ).drop("seller")
    return summary.fillna(0, subset=["sale_count", "revenue", "place_count"])


def find_price_outliers(sales: DataFrame, factor: int = 10) -> DataFrame:
    """Find the sales priced more than `factor` times above or below their title's exact median.

    The median lies between a title's minimum and maximum price, so it is computed only for the few
    titles whose maximum exceeds `factor` times their minimum.
    """
    price = col("price").cast("double")
    median = col("median")
    priced_sales = sales.filter(isnotnull("title") & isnotnull("price"))
    ranges = priced_sales.groupBy("title").agg(
        (F.max(price) > factor * F.min(price)).alias("wide")
    )
    candidates = join_dimension(
        priced_sales, materialize(ranges.filter("wide"), "wide-titles"), "title"
    ).filter("wide")
    with_medians = join_dimension(
        priced_sales,
        materialize(medians(candidates, "title", "price"), "medians"),
        "title",
    )
    is_outlier = (price > factor * median) | (price * factor < median)
    return with_medians.filter(is_outlier).withColumnRenamed("median", "median_price")


def estimate_titles_per_place(sales: DataFrame) -> DataFrame:
    """Estimate the number of distinct titles sold per shop and overall (the `is_total` row).

    Only one HyperLogLog sketch per shop and task is shuffled, and the total is their union.
    """
    # Hash the titles because sketches ignore empty strings, which count as a title here.
    title_hash = when(isnotnull("title"), xxhash64("title"))
    place_sketches = sales.groupBy("place").agg(
        count("*").alias("sale_count"),
        hll_sketch_agg(title_hash, _SKETCH_BITS).alias("sketch"),
    )
    grand_total = place_sketches.agg(
        zeroifnull(F.sum("sale_count")).alias("sale_count"),
        hll_union_agg("sketch").alias("sketch"),
        lit(True).alias("is_total"),
    )
    combined = place_sketches.withColumn("is_total", lit(False)).unionByName(
        grand_total, allowMissingColumns=True
    )
    estimate = hll_sketch_estimate("sketch").alias("title_estimate")
    return combined.select("is_total", "place", "sale_count", estimate)


def compute_genre_price_quantiles(
    books: DataFrame, sales: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute price percentiles per genre over the joined rows.

    A quantile sketch would have to process every joined row. A price histogram weighted by edition
    count is smaller than the join and also gives exact results.
    """
    price_histogram = aggregate_sales(sales, "title", "price")
    weighted_histogram = lookup_join(
        price_histogram,
        count_editions(books, "genre"),
        ["title"],
        spread_by="price",
        splits=find_hot_keys(sales, ["title"]),
    )
    ranks = {
        str(percentile): lambda size, p=percentile: ceil(size * p / 100)
        for percentile in percentiles
    }
    weight = col("sale_count") * col("book_rows")
    return (
        values_at_ranks(weighted_histogram, "genre", "price", ranks, weight)
        .unpivot(["genre", "size"], list(ranks), "point", "price")
        .select(
            "genre",
            col("point").cast("bigint").alias("percent_point"),
            col("size").alias("sale_count"),
            "price",
        )
    )
