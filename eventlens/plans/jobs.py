"""Batch jobs that publish results: CSV exports, serving tables, ingest, stores.

Each job writes its outputs under a folder given by the caller, replacing what
an earlier run wrote there, and returns the rows it published. The ``*_query``
functions run a job into a fresh folder inside the session's shared work folder
and return its result, so a job's outputs can be inspected afterwards.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import affinity, basket, carts, game, players, profiling, recommend, rooms
from eventlens.operators.audit import metadata_issue_counts, with_metadata_issue
from eventlens.operators.ingest import accepted_events, rejected_records, type_event_log
from eventlens.session import checkpointed, new_run_dir
from eventlens.sources.csv_files import read_csv_result, read_event_log, write_csv
from eventlens.sources.keyed_tables import path_exists
from eventlens.sources.tables import read_table, read_table_for_parsing

log = logging.getLogger(__name__)

PAIRS_SCHEMA = "item1 string, item2 string, frequency bigint"
LOGGED_CATEGORIES = 20


def basket_affinity_job(logs: DataFrame, out_dir: str) -> DataFrame:
    """Category counts, pairs and affinity as CSV; the largest category counts are logged.

    Returns the exported bought-together rows in export order: frequency
    descending, then item1, item2. The input is not cached: each export reads only
    the columns it needs straight from the columnar source.
    """
    counts = affinity.category_distribution(logs).orderBy(F.desc("count"), "category")
    write_csv(counts, f"{out_dir}/category_counts")
    for row in counts.limit(LOGGED_CATEGORIES).collect():
        log.info("category %s: %s", row["category"], row["count"])
    pairs = csv_round_trip(basket.market_basket(logs), f"{out_dir}/market_basket")
    write_csv(affinity.ordered_affinity(affinity.user_affinity(logs), n=None), f"{out_dir}/user_affinity")
    return pairs


def basket_affinity_from_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Run :func:`basket_affinity_job` on CSV log files, keeping every record.

    Missing last fields are null and extra ones are ignored. The files are parsed
    once, into ``records``, since they can't be split and every export needs them.
    """
    records = read_event_log(spark, csv_path).select(
        "session_id", F.col("user_id").try_cast("bigint").alias("user_id"), "event_type", "product_id", "product_metadata")
    records.write.mode("overwrite").parquet(f"{out_dir}/records")
    return basket_affinity_job(spark.read.parquet(f"{out_dir}/records"), out_dir)


def csv_round_trip(pairs: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write pairs as CSV with a header, in one file on request, then read them back in export order."""
    write_csv(basket.top_pairs(pairs, n=None), path, single_file=single_file)
    return basket.top_pairs(read_csv_result(pairs.sparkSession, path, PAIRS_SCHEMA), n=None)


def publish_profiles(logs: DataFrame, path: str) -> DataFrame:
    """Write user profiles sorted by user, replacing earlier ones; return them as stored."""
    profiles = affinity.user_profiles(affinity.user_affinity(logs))
    return _publish(profiles, path, "user_id")


def publish_serving_tables(logs: DataFrame, out_dir: str) -> DataFrame:
    """Write user profiles sorted by user and pairs sorted by (item1, item2).

    Range partitioning plus a sort within each file keeps row-group min/max
    statistics tight, so a lookup by key reads only the files and row groups
    whose ranges hold it. Each run replaces both tables whole.
    """
    profiles = publish_profiles(logs, f"{out_dir}/user_profiles")
    pairs = basket.market_basket(logs)
    (pairs.repartitionByRange("item1", "item2").sortWithinPartitions("item1", "item2")
     .write.mode("overwrite").parquet(f"{out_dir}/market_basket"))
    return profiles


def publish_partners(logs: DataFrame, path: str) -> DataFrame:
    """Write each product's usual partners sorted by product, replacing earlier ones; return them as stored."""
    partners = recommend.partner_lists(basket.market_basket(logs))
    return _publish(partners, path, "product_id")


def publish_catalog(catalog: DataFrame, path: str) -> DataFrame:
    """Write the product catalogue sorted by product, replacing the earlier one; return it as stored."""
    return _publish(catalog, path, "product_id")


def _publish(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Write a table so that a lookup by ``key`` reads only the files and row groups that can hold it."""
    rows.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def sync_player_scores(stored: DataFrame, totals: DataFrame, out_dir: str) -> DataFrame:
    """Write ``players`` with their totals from the topic, and totals without a stored player to ``unknown_players``.

    A player without messages keeps the stored score, null reading as 0.
    """
    totals = checkpointed(totals)
    synced = game.synced_scores(stored, totals)
    totals.join(stored, "player_id", "left_anti").write.mode("overwrite").parquet(f"{out_dir}/unknown_players")
    return _publish(synced, f"{out_dir}/players", "player_id")


def cart_abandonment_job(logs: DataFrame, out_dir: str) -> DataFrame:
    """Labelled abandoned carts, exported as CSV with a header."""
    labelled = carts.label_discounts(carts.abandoned_carts(logs), affinity.user_affinity(logs))
    write_csv(labelled, f"{out_dir}/cart_abandonment")
    return read_csv_result(logs.sparkSession, f"{out_dir}/cart_abandonment",
                           "session_id string, user_id bigint, product_id string, category string, label string")


def ingest_event_logs(spark: SparkSession, csv_path: str, out_dir: str) -> dict:
    """Parse CSV log files into a typed Parquet table and quarantine the rest.

    Writes ``events`` (typed rows, replaced each run) and ``rejected`` (file
    name, raw text, reason). Each table is written straight from the files, so no
    third copy of the log is stored. Returns the counts of read, accepted and
    rejected records.
    """
    typed = type_event_log(read_event_log(spark, csv_path))
    accepted_events(typed).write.mode("overwrite").parquet(f"{out_dir}/events")
    rejected_records(typed).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    accepted, rejected = (spark.read.parquet(f"{out_dir}/{t}").count() for t in ("events", "rejected"))
    report = {"read": accepted + rejected, "accepted": accepted, "rejected": rejected}
    log.info("ingest %s: %s", csv_path, report)
    return report


def audit_metadata_job(logs: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine rows with a metadata defect (with the issue) and return counts per issue."""
    with_metadata_issue(logs).where(F.col("issue").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return metadata_issue_counts(logs.sparkSession.read.parquet(f"{out_dir}/quarantine"))


def register_players_job(signups: DataFrame, players_store: str, recent_store: str,
                         ttl_seconds: int = players.RECENT_TTL_SECONDS,
                         existing: DataFrame | None = None) -> DataFrame:
    """Append new players and their recent-player entries to the two stores.

    Ids derive from the request id, so a rerun gives the same ids, and rows
    already in a store are not appended twice. Recent-player entries hold until
    ``expires_at`` and lie in one folder per day of expiry, ``expires_on``.
    ``existing`` players, when given, are checked for id clashes as well.
    """
    made = checkpointed(players.register_players(signups, existing))
    _missing_from(players_store, made.select("player_id", "username", "total_score")) \
        .write.mode("append").parquet(players_store)
    ttl = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(ttl_seconds))
    recent = made.join(signups.select("request_id", "requested_at"), "request_id").select(
        "player_id", "username", F.lit(0).cast("bigint").alias("score"),
        (F.col("requested_at") + ttl).alias("expires_at")).withColumn("expires_on", F.to_date("expires_at"))
    _missing_from(recent_store, recent).write.mode("append").partitionBy("expires_on").parquet(recent_store)
    return made


def _missing_from(store: str, rows: DataFrame) -> DataFrame:
    """The rows whose player is not in the store yet; a store without a folder is empty."""
    if not path_exists(rows.sparkSession, store):
        return rows
    stored = rows.sparkSession.read.schema(rows.schema).parquet(store)
    return rows.join(stored.select("player_id"), "player_id", "left_anti")


def room_state_job(creates: DataFrame, joins: DataFrame, out_dir: str) -> DataFrame:
    """Write join decisions, room members and rooms; return player counts per creation."""
    admitted = checkpointed(rooms.admit_room_joins(joins, creates))
    admitted.select("seq", "room_id", "player_id", "joined_at", "accepted") \
        .write.mode("overwrite").parquet(f"{out_dir}/join_decisions")
    rooms.room_members(admitted).write.mode("overwrite").parquet(f"{out_dir}/room_members")
    occupancy = rooms.room_occupancy(creates, admitted)
    hosts = creates.groupBy("room_id", "created_at").agg(F.max("host_player_id").alias("host_player_id"))
    (occupancy.join(hosts, ["room_id", "created_at"])
     .withColumn("expires_at", rooms.expires(F.col("created_at"), rooms.ROOM_TTL_SECONDS))
     .write.mode("overwrite").parquet(f"{out_dir}/rooms"))
    return occupancy


def profile_log_job(logs: DataFrame) -> DataFrame:
    """Log five sample rows and each column's nullability; return the schema profile with the row count."""
    for row in profiling.preview(logs, 5).collect():
        log.info("sample: %s", row)
    for field in logs.schema:
        log.info("column %s: %s", field.name, "nullable" if field.nullable else "not null")
    return profiling.schema_profile(logs)


def basket_affinity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the bought-together and affinity batch export; return the pair export."""
    return basket_affinity_job(read_table(spark, tables_dir, "shop_events"),
                               new_run_dir(spark, "basket_affinity_batch"))


def result_csv_export_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export bought-together pairs as CSV and return them as read back."""
    pairs = basket.market_basket(read_table(spark, tables_dir, "shop_events"))
    return csv_round_trip(pairs, f"{new_run_dir(spark, 'result_csv_export')}/market_basket")


def serving_tables_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish profile and pair tables for key lookup; return the stored profiles."""
    return publish_serving_tables(read_table(spark, tables_dir, "shop_events"),
                                  new_run_dir(spark, "serving_tables_load"))


def profile_lookup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up every user of the log, and two ids no user has, in the published profiles."""
    logs = read_table(spark, tables_dir, "shop_events")
    stored = publish_profiles(logs, f"{new_run_dir(spark, 'profile_lookup')}/user_profiles")
    requests = (logs.where(F.col("user_id").isNotNull()).select("user_id")
                .unionByName(spark.createDataFrame([(-1,), (-2,)], "user_id bigint")))
    return affinity.lookup_user_profiles(stored, requests)


def cart_abandonment_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export labelled abandoned carts as CSV; return the exported rows."""
    return cart_abandonment_job(read_table(spark, tables_dir, "shop_events"),
                                new_run_dir(spark, "cart_abandonment_batch"))


def metadata_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine defective metadata rows; return rows and products per issue."""
    return audit_metadata_job(read_table_for_parsing(spark, tables_dir, "shop_events"),
                              new_run_dir(spark, "metadata_audit"))


def room_lifecycle_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write join decisions, members and rooms; return player counts per creation."""
    return room_state_job(read_table(spark, tables_dir, "room_creates"),
                          read_table(spark, tables_dir, "room_joins"),
                          new_run_dir(spark, "room_lifecycle"))


def shop_log_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the stored log: sample rows logged; columns, types and row count returned."""
    return profile_log_job(read_table(spark, tables_dir, "shop_events")).select(
        "position", "column_name", "data_type", "row_count")


def publish_events_job(encoded: DataFrame, topic_path: str) -> DataFrame:
    """Append encoded payloads to a text topic folder (one UTF-8 line each, no key).

    The encoded rows are checkpointed first, so the published text and the
    returned rows come from one evaluation of the emit time.
    """
    from eventlens.sources.topics import publish_events

    fixed = checkpointed(encoded)
    publish_events(fixed, "text", topic_path)
    return fixed


def game_event_publish_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish valid game events with the fixed emit time; return offsets and payloads."""
    from eventlens.plans.game import game_event_publish

    return publish_events_job(game_event_publish(spark, tables_dir),
                              f"{new_run_dir(spark, 'game_event_publish')}/topic")


def player_registration_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register every sign-up into a fresh player store with recent-player entries."""
    run = new_run_dir(spark, "player_registration")
    return register_players_job(read_table(spark, tables_dir, "signups"), f"{run}/players",
                                f"{run}/recent_players", existing=read_table(spark, tables_dir, "players"))


def basket_recommendations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the usual partners of every product, then look up recommendations for every cart."""
    logs = read_table(spark, tables_dir, "shop_events")
    partners = publish_partners(logs, f"{new_run_dir(spark, 'basket_recommendations')}/partners")
    return recommend.recommend_for_carts(logs, partners)


def product_catalog_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the product catalogue for lookup by product; return it as stored."""
    from eventlens.plans.shop import product_catalog

    return publish_catalog(product_catalog(spark, tables_dir), f"{new_run_dir(spark, 'product_catalog')}/catalog")


def player_score_sync_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored players' scores up to date from the game topic; return the new table."""
    from eventlens.plans.game import player_totals

    return sync_player_scores(read_table(spark, tables_dir, "players"), player_totals(spark, tables_dir),
                              new_run_dir(spark, "player_score_sync"))
