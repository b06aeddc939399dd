import uuid

from tests.support import evaluate
from tillworks.functions.keys import surrogate_key

COLLISION_CANDIDATES = [
    ("ab", "c"),
    ("a", "bc"),
    ("a|1:b", ""),
    ("a", "b|0:"),
    ("", ""),
    (None, ""),
    ("", None),
    (None, None),
]


def test_distinct_natural_keys_and_entities_produce_distinct_uuids(spark):
    keys = [
        key
        for entity in ("manager", "restaurant")
        for key in evaluate(
            spark,
            "a string, b string",
            COLLISION_CANDIDATES,
            surrogate_key(entity, "a", "b"),
        )
    ]
    assert len(set(keys)) == len(keys)
    assert all(
        str(uuid.UUID(key)) == key and uuid.UUID(key).version == 8 for key in keys
    )


def test_surrogate_key_is_independent_of_other_rows(spark):
    key_expr = surrogate_key("manager", "a", "b")
    all_keys = evaluate(spark, "a string, b string", COLLISION_CANDIDATES, key_expr)
    assert (
        evaluate(spark, "a string, b string", COLLISION_CANDIDATES[3:4], key_expr)
        == all_keys[3:4]
    )
