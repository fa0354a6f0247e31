"""Customer entity resolution: find duplicate accounts and merge them into golden records.

Accounts are never compared pairwise. Each match rule generates match keys, accounts that share one
are linked to the account with the lowest ID, and the connected components form the clusters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import count_rows
from starmart.functions.text import (
    normalize_unicode_text,
    extract_acronyms,
    normalize_phone,
    normalize_ascii_text,
    fuzzy_match_keys,
)
from starmart.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from starmart.operators.frames import prepare_for_skew_join
from starmart.plans.dimensions import describe_customers
from starmart.plans.model import CUSTOMERS_DIM
from starmart.session import materialize
from starmart.sources.extracts import Extracts, Sources
from starmart.sources.specs import TableSpec
from starmart.sources.warehouse import Warehouse

GOLDEN_CUSTOMERS = TableSpec(
    name="golden_customers",
    description="One best record per real customer, under the least key of its accounts",
    columns={**CUSTOMERS_DIM.columns, "account_count": "bigint"},
    required=("key",),
    primary_key=("key",),
)
ACCOUNT_CROSSWALK = TableSpec(
    name="account_crosswalk",
    description="The golden record of every customer account",
    columns={"customer_key": "bigint", "golden_key": "bigint"},
    required=("customer_key", "golden_key"),
    primary_key=("customer_key",),
    foreign_keys={"golden_key": GOLDEN_CUSTOMERS.name},
)


def customer_duplicate_clusters(spark: SparkSession, source: Extracts) -> DataFrame:
    """Cluster accounts that match, directly or transitively, on phone or on name and address."""
    accounts = Sources.at(spark, source)["src_customer"].select(
        F.col("c_custkey").alias("node"),
        normalize_phone("c_phone").alias("phone"),
        normalize_ascii_text("c_name").alias("name"),
        normalize_ascii_text("c_address").alias("address"),
    )
    match_keys = accounts.selectExpr(
        "node", "explode(array(array(phone), array(name, address))) AS match"
    ).filter("array_compact(match) = match")
    components = connected_components(
        build_edges_by_shared_key(match_keys, "node", ["match"])
    )
    members = _with_master_key(accounts.select("node"), components)
    duplicate_counts = components.groupBy(F.col("root").alias("master_key")).count()
    return members.join(
        prepare_for_skew_join(duplicate_counts), "master_key", "left"
    ).selectExpr(
        "node AS customer_key", "master_key", "coalesce(count, 0) + 1 AS cluster_size"
    )


def fuzzy_match_accounts(accounts: DataFrame) -> DataFrame:
    """Add `master_key` and normalized columns to accounts with key, name, address and phone.

    Two accounts match if their names differ by at most one typo, and they have either the same
    phone or addresses that differ by at most one typo. Case, accents and whitespace are ignored.
    Names with different acronyms are treated as different companies.
    """
    normalized = materialize(
        accounts.withColumnRenamed("key", "node").withColumns(
            {
                "name_form": normalize_unicode_text("name"),
                "initials_form": normalize_unicode_text(extract_acronyms("name")),
                "address_form": normalize_unicode_text("address"),
                "phone_form": normalize_phone("phone"),
            }
        )
    )
    contact_keys = F.concat(
        F.when(F.isnotnull("address_form"), fuzzy_match_keys("address_form")).otherwise(
            F.array()
        ),
        F.expr("IF(phone_form IS NULL, array(), array(xxhash64('phone', phone_form)))"),
    )
    match_keys = materialize(
        _generate_name_blocking_keys(normalized).join(normalized, "node")
    ).select("node", "name_key", F.explode(contact_keys).alias("evidence"))
    edges = build_edges_by_shared_key(match_keys, "node", ["name_key", "evidence"])
    return _with_master_key(normalized, connected_components(edges)).withColumnRenamed(
        "node", "key"
    )


def build_golden_records(matched_accounts: DataFrame) -> DataFrame:
    """Build one golden record per cluster from `fuzzy_match_accounts`, with its `account_count`.

    Each attribute takes the most frequent normalized value, as spelled by the lowest-keyed account
    that has it. The lowest key also breaks ties. Blank text and placeholder phone numbers are
    never selected.
    """
    unpivoted = matched_accounts.selectExpr(
        "master_key",
        "key",
        """stack(4, 'name', name_form, array(trim(name)),
                    'address', address_form, array(trim(address)),
                    'phone', phone_form, array(trim(phone)),
                    'place', IF(region IS NULL, NULL, to_json(array(nation, region))),
                             array(nation, region)) AS (attribute, form, value)""",
    )
    value_counts = unpivoted.groupBy("master_key", "attribute", "form").agg(
        count_rows().alias("votes"),
        F.min("key").alias("first_key"),
        F.min_by("value", "key").alias("value"),
    )

    def select_surviving_value(condition: str) -> Column:
        rank_expr = "struct(form IS NOT NULL, votes, -first_key)"
        return F.expr(f"max_by(value, {rank_expr}) FILTER (WHERE {condition})")

    # A nation without a region has a null `form`, but is still preferred over a missing nation.
    location = select_surviving_value("attribute = 'place'")
    return value_counts.groupBy(F.col("master_key").alias("key")).agg(
        *(
            select_surviving_value(f"attribute = '{col}' AND form IS NOT NULL")[
                0
            ].alias(col)
            for col in ("name", "address", "phone")
        ),
        location[0].alias("nation"),
        location[1].alias("region"),
        F.expr("sum(votes) FILTER (WHERE attribute = 'name') AS account_count"),
    )


def customer_golden_records(
    spark: SparkSession, source: Extracts, target: str | None = None
) -> DataFrame:
    """Write and return one golden record per cluster of fuzzy-matched accounts.

    Also writes `account_crosswalk`, which maps every account to its golden record.
    """
    sources = Sources.at(spark, source)
    accounts = describe_customers(
        sources["src_customer"], sources["src_nation"], sources["src_region"], "left"
    )
    matched_accounts = fuzzy_match_accounts(accounts.select(*CUSTOMERS_DIM.columns))
    crosswalk = matched_accounts.selectExpr(
        "key AS customer_key", "master_key AS golden_key"
    )
    with Warehouse(spark, target).run() as warehouse:
        golden_records, _ = warehouse.overwrite_all(
            (GOLDEN_CUSTOMERS, build_golden_records(matched_accounts)),
            (ACCOUNT_CROSSWALK, crosswalk),
        )
    return golden_records


def _generate_name_blocking_keys(normalized: DataFrame) -> DataFrame:
    """Return each account's blocking keys (`name_key`) shared with an identical or similar name."""
    name_keys = normalized.filter("name_form IS NOT NULL").select(
        "node",
        F.xxhash64("name_form").alias("whole_name"),
        F.explode(fuzzy_match_keys("name_form", "initials_form")).alias("name_key"),
    )
    # Prune keys: most names have no near match, and identical names need only their first key.
    is_fuzzy_match = "min(whole_name) < max(whole_name)"
    is_exact_match = "min(node) < max(node) AND name_key = min(whole_name)"
    key_flags = name_keys.groupBy("name_key").agg(
        F.expr(f"{is_fuzzy_match} OR {is_exact_match} AS is_shared")
    )
    shared_keys = prepare_for_skew_join(key_flags.filter("is_shared"))
    return name_keys.join(shared_keys, "name_key", "left_semi").select(
        "node", "name_key"
    )


def _with_master_key(accounts: DataFrame, components: DataFrame) -> DataFrame:
    joined = accounts.join(components, "node", "left")
    return joined.withColumn("master_key", F.coalesce("root", "node")).drop("root")
