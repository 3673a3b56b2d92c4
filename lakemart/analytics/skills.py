"""Top skills and frequent skill combinations in job postings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.text import list_items, lower_key, not_blank
from lakemart.operators.itemsets import find_frequent_itemsets
from lakemart.operators.ranking import top_rows
from lakemart.sources.tables import load, repartition_small_table

SKILLS_PER_TITLE = 5
# A frequent itemset must meet both thresholds. Support is relative to the rows that list skills.
MIN_ITEMSET_ROWS = 30
MIN_ITEMSET_SUPPORT = 0.005


def top_skills(postings: DataFrame, k: int = SKILLS_PER_TITLE) -> DataFrame:
    """Return the ``k`` most frequent skills per title, with their share of all rows for that title."""
    # Prepend a null skill to every row to count title totals. It sorts first, so one ranking gives the total and top k.
    exploded_skill = F.explode(F.array_prepend(list_items("skills"), None)).alias(
        "skill"
    )
    title_skills = postings.where(not_blank("job_title")).select(
        lower_key("job_title").alias("title"), "skills"
    )
    counts = (
        title_skills.select("title", exploded_skill)
        .groupBy("title", "skill")
        .agg(F.count("*").alias("n_rows"))
    )
    ranked = top_rows(
        counts, ["title"], [F.desc("n_rows"), F.asc_nulls_first("skill")], k + 1
    )
    share = F.col("n_rows") / F.max("n_rows").over(Window.partitionBy("title"))
    shares = ranked.select(
        "title",
        "skill",
        (F.col("row_no") - 1).alias("row_no"),
        "n_rows",
        share.alias("share"),
    )
    return shares.where(F.col("skill").isNotNull())


def mine_skill_itemsets(
    postings: DataFrame,
    min_rows: int = MIN_ITEMSET_ROWS,
    min_support: float = MIN_ITEMSET_SUPPORT,
) -> DataFrame:
    """Return all frequent itemsets of two or more skills, each as a sorted, comma-separated string."""
    itemsets = find_frequent_itemsets(
        postings.select(list_items("skills").alias("items")), min_rows, min_support
    )
    return itemsets.where(F.size("items") > 1).select(
        F.array_join("items", ",").alias("skill_set"),
        F.size("items").alias("set_size"),
        "n_rows",
        "support",
    )


def top_skills_per_title(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most requested skills per title."""
    return top_skills(repartition_small_table(load(spark, sf_dir, "job_postings")))


def frequent_skill_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sets of skills that frequently co-occur in postings."""
    return mine_skill_itemsets(
        repartition_small_table(load(spark, sf_dir, "job_postings"))
    )
