"""Tests that jobs avoid unnecessary shuffles of wide rows."""

import pytest
from pyspark.sql import functions as F

from playmart import session
from playmart.operators import joins, set_joins, text_codes
from playmart.operators.joins import prefilter_by_keys, exclude_rows
from playmart.plans import erasure, etl, incremental, publishing, star
from playmart.plans.compaction import compact_table, partition_file_stats
from playmart.quality import deliveries, lenient
from playmart.reports import charts
from playmart.schemas import FACT_COLUMNS, SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from playmart.scratch import materialize
from playmart.session import settings
from playmart.sources import layout
from playmart.tables import Partitioning, TableSpec, fields
from tests.samples import catalog_frame, event, events_frame, song
from tests.support import assert_rows_equal, collect_rows, measure_shuffle_bytes

pytestmark = pytest.mark.usefixtures("as_at_scale")

TEXTS_SPEC = TableSpec(
    "texts", fields(text="string", day="date"), partitioning=Partitioning("day", "date")
)
TEXT_BYTES = 6000 * 128
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "20k"}


@pytest.fixture
def texts(spark):
    day_expr = "IF(id % 3 > 0, date_add(DATE'2025-01-01', int(id % 3)), NULL) AS day"
    df = spark.range(6000, numPartitions=4).selectExpr(
        "sha2(string(id), 512) AS text", day_expr
    )
    return materialize(df)


def test_large_partitions_are_written_and_compacted_without_shuffle(
    spark, warehouse, texts, monkeypatch
):
    monkeypatch.setattr(layout, "_WORTH_MEASURING_BYTES", 0)
    monkeypatch.setattr(layout, "_MIN_ROWS_PER_FILE", 100)
    assert (
        measure_shuffle_bytes(spark, lambda: warehouse.append(TEXTS_SPEC, texts))
        < TEXT_BYTES / 10
    )
    assert all(
        row.files > 1 for row in partition_file_stats(warehouse, TEXTS_SPEC).collect()
    )
    assert (
        measure_shuffle_bytes(spark, lambda: compact_table(warehouse, TEXTS_SPEC))
        < TEXT_BYTES / 10
    )
    assert [
        row.files for row in partition_file_stats(warehouse, TEXTS_SPEC).collect()
    ] == [1, 1, 1]
    assert_rows_equal(warehouse.read(TEXTS_SPEC), texts)


def test_small_partitions_are_written_as_one_file_each(warehouse, texts, monkeypatch):
    monkeypatch.setattr(layout, "_WORTH_MEASURING_BYTES", 0)
    warehouse.append(TEXTS_SPEC, texts)
    assert [
        row.files for row in partition_file_stats(warehouse, TEXTS_SPEC).collect()
    ] == [1, 1, 1]


def test_exclude_rows_shuffles_only_candidate_matches(spark, texts):
    source_df = texts.filter("text < '88'")
    excluded_df = texts.filter("text > '8'")
    result_rows = []
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: result_rows.extend(
                collect_rows(exclude_rows(source_df, excluded_df))
            ),
        )
    assert_rows_equal(result_rows, texts.filter("text < '8'"))
    assert shuffle_bytes < TEXT_BYTES / 3


def test_exclude_rows_handles_hash_collisions(spark, texts, monkeypatch):
    monkeypatch.setattr(joins, "_key_hash", lambda df, keys: F.ascii("text"))
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        result_df = exclude_rows(texts.union(texts), texts.filter("text > '88'"))
        assert_rows_equal(result_df, texts.union(texts).filter("text < '88'"))


def test_prefilter_keeps_all_matching_rows_without_shuffle(spark, texts):
    keys_df = texts.filter("text < '2'")
    result_rows = []
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: result_rows.extend(collect_rows(prefilter_by_keys(texts, keys_df))),
        )
    assert_rows_equal(result_rows, keys_df)
    assert shuffle_bytes < TEXT_BYTES / 20
    assert_rows_equal(prefilter_by_keys(texts, keys_df), texts)


@pytest.fixture
def wide_plays(spark, texts):
    play_df = events_frame(spark, [event()]).drop("useragent")
    return materialize(
        texts.select(F.col("text").alias("useragent")).crossJoin(F.broadcast(play_df))
    )


def test_build_facts_shuffles_once_and_balances_skewed_key(spark, wide_plays):
    facts_df = star.build_facts(wide_plays, catalog_frame(spark, [song(), song()]))
    assert measure_shuffle_bytes(spark, facts_df.collect) < 1.5 * TEXT_BYTES
    partition_sizes = facts_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 2000


def test_build_facts_deduplicates_plays_across_titles_of_same_song(spark):
    plays = [
        event(),
        event(),
        event(song="Alfa"),
        event(song="Beta"),
        event(song="Beta"),
    ]
    songs = [song(), song(title="Alfa"), song(title="Beta", song_id="S2")]
    songs += [song(song_id=None), song(title="Beta", song_id=None)]
    facts_df = star.build_facts(events_frame(spark, plays), catalog_frame(spark, songs))
    assert_rows_equal(facts_df.select("song_id"), [("S1",), ("S2",), (None,)])


@pytest.fixture
def counted_facts(spark):
    """Return a 100-row fact DataFrame and an accumulator that counts row evaluations."""
    eval_count = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.range(100, numSlices=2).map(
        lambda _: eval_count.add(1) or (1, "S1")
    )
    return spark.createDataFrame(rdd, "user_id bigint, song_id string"), eval_count


def test_lookup_dimension_evaluates_expensive_facts_once(spark, counted_facts):
    facts_df, eval_count = counted_facts
    songs_df = star.build_songs(catalog_frame(spark, [song()]))
    assert (
        len(
            joins.lookup_dimension(facts_df, songs_df, "song_id", costly=True).collect()
        )
        == 100
    )
    assert eval_count.value == 100


def test_lsh_bands_are_shuffled_once(spark):
    set_items_df = spark.range(2000).selectExpr(
        "id AS owner", "1L AS size", "id AS item"
    )
    num_bands, bytes_per_entry = 291, 24

    def find_candidate_pairs():
        assert (
            set_joins._lsh_candidate_pairs(set_items_df, 20_000, 0.5, 0.9999).collect()
            == []
        )

    assert measure_shuffle_bytes(spark, find_candidate_pairs) < 2000 * (
        num_bands * bytes_per_entry + 2 * 256 * 8
    )


def test_top_songs_by_gender_evaluates_facts_once(spark, counted_facts):
    facts_df, eval_count = counted_facts
    users_df = star.build_users(events_frame(spark, [event()]))
    songs_df = star.build_songs(catalog_frame(spark, [song()]))
    assert_rows_equal(
        charts.top_songs_by_gender(facts_df, users_df, songs_df), [("F", "Alpha", 100)]
    )
    assert eval_count.value == 100


def test_late_catalog_shuffles_only_matching_plays(spark, warehouse, wide_plays):
    warehouse.append(
        STAGING_EVENTS, wide_plays.unionByName(events_frame(spark, [event(song="7")]))
    )
    late_catalog_df = catalog_frame(spark, [song(title=str(i)) for i in range(400)])
    late_catalog_df, inserted_rows = (
        late_catalog_df.withColumn("song_id", F.sha2("title", 256)),
        [],
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: inserted_rows.extend(
                incremental.add_songs_to_star(warehouse, late_catalog_df).collect()
            ),
        )
    assert [fact.user_agent for fact in inserted_rows] == ["agent/1"]
    assert shuffle_bytes < TEXT_BYTES / 2


def test_top_songs_within_gender_evaluates_facts_once(spark, counted_facts):
    facts_df, eval_count = counted_facts
    users_df = star.build_users(events_frame(spark, [event()]))
    assert_rows_equal(
        charts.top_songs_within_gender(facts_df, users_df), [("F", 1, "S1", 100)]
    )
    assert eval_count.value == 100


def test_lenient_songplays_computes_played_songs_once(spark):
    events_df = events_frame(spark, [event()])
    scan_count = spark.sparkContext.accumulator(0)
    tracked_df = spark.createDataFrame(
        events_df.rdd.map(lambda row: scan_count.add(1) or row), events_df.schema
    )
    facts_df = lenient.build_songplays_lenient(
        tracked_df, catalog_frame(spark, [song()])
    )
    assert [fact.song_id for fact in facts_df.collect()] == ["S1"]
    # One scan to list the played songs, one to detect skewed keys, and one for the join.
    assert scan_count.value == 3


def test_deduplication_parallelism_scales_with_log_size(spark, wide_plays, monkeypatch):
    monkeypatch.setattr(session, "_FILE_BYTES_PER_TASK", TEXT_BYTES // 30)
    deduped_df = deliveries.dedupe_events(wide_plays)
    assert measure_shuffle_bytes(spark, deduped_df.collect) < 1.5 * TEXT_BYTES
    partition_sizes = deduped_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 300


AGENT_BYTES = 6000 * 512


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(layout, "_WORTH_MEASURING_BYTES", 0)
    monkeypatch.setattr(text_codes, "_WORTH_CODING_BYTES", 0)


@pytest.fixture
def plays_of_few_agents(spark, as_if_large):
    """Return one play for each of 6000 users, who share 1500 long synthetic user agents."""
    user_agent = F.concat(
        *(F.expr(f"sha2(concat(id % 1500, '{suffix}'), 512)") for suffix in "abcd")
    )
    users_df = (
        spark.range(6000, numPartitions=1)
        .select("id", user_agent)
        .toDF("userid", "useragent")
    )
    play_df = events_frame(spark, [event()]).drop(*users_df.columns)
    return materialize(users_df.crossJoin(F.broadcast(play_df)))


def test_load_does_not_shuffle_repeated_strings_per_fact(
    spark, warehouse, plays_of_few_agents
):
    catalog_df = catalog_frame(spark, [song(), song()])
    warehouse.append(STAGING_EVENTS, plays_of_few_agents)
    warehouse.append(STAGING_SONGS, catalog_df)
    assert (
        measure_shuffle_bytes(spark, lambda: etl.insert_star(warehouse))
        < 0.75 * AGENT_BYTES
    )
    stored_df = warehouse.read(SONGPLAYS).select(*FACT_COLUMNS)
    assert_rows_equal(stored_df, star.matched_plays(plays_of_few_agents, catalog_df))


def test_small_partitions_are_coalesced_without_shuffle(
    spark, warehouse, texts, as_if_large
):
    assert (
        measure_shuffle_bytes(spark, lambda: warehouse.append(TEXTS_SPEC, texts))
        < TEXT_BYTES / 10
    )
    assert_rows_equal(warehouse.read(TEXTS_SPEC), texts)


@pytest.mark.parametrize("bits", [1, 15])
def test_dictionary_encoder_round_trips_encoded_and_unencoded_strings(
    spark, as_if_large, monkeypatch, bits
):
    monkeypatch.setattr(text_codes, "_CODE_BITS", bits)
    values = [None, "", "a", "A", "é", "x" * 600]
    pairs = [(first, second) for first in values for second in values] + [
        ("once", None)
    ]
    df = materialize(
        spark.createDataFrame(pairs + pairs[:9], "first string, second string")
    )
    encoder = text_codes.DictionaryEncoder(df, df.columns)
    assert encoder.added
    assert_rows_equal(encoder.restore(encoder.shorten(df).distinct()), pairs)


def test_replayed_batch_is_merged_without_shuffling_repeated_strings(
    spark, warehouse, plays_of_few_agents
):
    def merge():
        catalog_df = catalog_frame(spark, [song()])
        return collect_rows(
            incremental.merge_songplays(warehouse, plays_of_few_agents, catalog_df)
        )

    initial_rows = merge()
    assert measure_shuffle_bytes(spark, merge) < 1.5 * AGENT_BYTES
    assert len(initial_rows) == 6000
    assert_rows_equal(warehouse.read(incremental.DAILY_SONGPLAYS), initial_rows)


def test_late_arriving_rows_do_not_shuffle_existing_partition(spark, warehouse):
    def make_plays(start_id, end_id, days_ago):
        play_df = events_frame(spark, [event()]).drop("userid")
        play_df = play_df.withColumn("ts", F.expr(f"ts - INTERVAL {days_ago} DAYS"))
        return materialize(
            spark.range(start_id, end_id).toDF("userid").crossJoin(F.broadcast(play_df))
        )

    def merge(events_df):
        return incremental.merge_songplays(
            warehouse, events_df, catalog_frame(spark, [song()])
        )

    merge(make_plays(0, 200_000, days_ago=3))
    batch_df = make_plays(0, 9000, days_ago=0).union(
        make_plays(199_998, 200_001, days_ago=3)
    )
    inserted_rows = []
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: inserted_rows.extend(merge(batch_df).collect())
        )
    assert sorted(fact.user_id for fact in inserted_rows) == [*range(9000), 200_000]
    assert shuffle_bytes < 200_000 * 4


def test_export_does_not_shuffle_repeated_strings_per_fact(
    spark, plays_of_few_agents, tmp_path
):
    catalog_df = catalog_frame(
        spark, [song(), song(song_id=None), song(song_id="S2", artist_id=None)]
    )
    facts_df = materialize(
        star.matched_plays(plays_of_few_agents, catalog_df).coalesce(1)
    )
    exported_dfs = []
    users_df = star.build_users(plays_of_few_agents)
    songs_df = star.build_songs(catalog_df)
    artists_df = star.build_artists(catalog_df)

    def export():
        wide_df = publishing.build_wide_songplays(
            facts_df, users_df, songs_df, artists_df
        )
        exported_dfs.append(
            publishing.export_by_month(wide_df, str(tmp_path / "export"))
        )

    assert measure_shuffle_bytes(spark, export) < AGENT_BYTES
    assert_rows_equal(exported_dfs[0].select(*FACT_COLUMNS), facts_df)
    attributes_df = (
        exported_dfs[0]
        .select("song_id", "title", F.isnull("artist_name"), "gender")
        .distinct()
    )
    assert_rows_equal(
        attributes_df,
        [
            ("S1", "Alpha", False, "F"),
            (None, None, False, "F"),
            ("S2", "Alpha", True, "F"),
        ],
    )


def test_erasure_does_not_shuffle_retained_facts(spark, warehouse, plays_of_few_agents):
    warehouse.append(
        STAGING_EVENTS, events_frame(spark, [event(userid=7, page="CloseAccount")])
    )
    facts_df = star.build_facts(plays_of_few_agents, catalog_frame(spark, [song()]))
    warehouse.append_numbered(SONGPLAYS, facts_df)
    retained_rows = collect_rows(warehouse.read(SONGPLAYS).filter("user_id != 7"))
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: erasure.erase_closed_accounts(warehouse)
        )
    assert_rows_equal(warehouse.read(SONGPLAYS), retained_rows)
    assert len(retained_rows) == 5999 and shuffle_bytes < AGENT_BYTES / 10
