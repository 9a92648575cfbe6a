"""Parser for paginated news search responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreshock.functions.parsing import parse_json_records, parse_utc_time
from foreshock.functions.text import join_text


def flatten_articles(responses_df: DataFrame) -> DataFrame:
    """Explode responses into one row per article, numbered from 1 within each response.

    A response without articles yields one row with a null ``article_no``; ``usable`` distinguishes an empty page from
    an error response or a malformed body.
    """
    page_columns = ["response_id", "ticker", "page_no", "run_date", "usable"]
    article = F.col("article")
    articles = parse_json_records(
        F.col("body"), ["title", "description", "publishedAt"], "articles"
    )
    pages_df = responses_df.withColumn("articles", articles).withColumns(
        {
            "run_date": F.col("fetched_at").cast("date"),
            "usable": F.col("articles").isNotNull(),
        }
    )
    return pages_df.select(
        *page_columns, F.posexplode_outer("articles").alias("index", "article")
    ).select(
        *page_columns,
        (F.col("index") + 1).alias("article_no"),
        join_text(article["title"], article["description"]).alias("text"),
        parse_utc_time(article["publishedAt"]).alias("published_at"),
    )
