"""Check that fuzzy matching does not generate every variant of long, similar names. All names are synthetic."""

from firmbell.operators.spelling import find_nearest_names
from tests.brute_force import edit_distance
from tests.support import to_multiset, count_shuffled_rows, spy_on_checkpoints


def test_names_with_shared_segments_are_not_expanded_to_all_variants(
    spark, monkeypatch
):
    names = [f"steel legend deluxe wifi edition {i:04d}" for i in range(0, 4200, 7)]
    queries = [
        names[5],
        names[9][1:],
        f"x{names[20]}x",
        names[30].replace("wifi", "wi-fi"),
        "steel legend deluxe wifi",
    ]
    best_matches = {
        query: min((edit_distance(query, name), name) for name in names)
        for query in queries
    }
    checkpointed_dfs = spy_on_checkpoints(spark, monkeypatch)
    matches_df = find_nearest_names(
        spark.createDataFrame([(query,) for query in queries], "text string"),
        spark.createDataFrame(
            [(name, name) for name in names], "name string, spelling string"
        ),
    )
    assert to_multiset(matches_df.collect()) == to_multiset(
        (query, name, distance)
        for query, (distance, name) in best_matches.items()
        if distance <= 2
    )
    assert 0 < count_shuffled_rows(matches_df, *checkpointed_dfs) < 200 * len(names)
