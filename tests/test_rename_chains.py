"""Long chains of renames that wait for each other, on made-up books."""

import datetime as dt

from ledgerspark.operators import changes
from ledgerspark.sources.tables import SCHEMAS

LENGTH = 1000


def test_a_long_chain_settles_in_few_jobs(spark):
    books = [(k, f"book {k}", 1, "Tersedia", *[""] * 5) for k in range(2 * LENGTH + 2)]
    asked = []
    for k in range(1, LENGTH + 1):
        asked.append((k, f"BOOK {k - 1}"))  # book 0 never moves, so each waits for a rename that is refused
        asked.append((LENGTH + 1 + k, f"bóok {LENGTH + k}" if k > 1 else "a free name"))  # each takes the name just left
    log = [
        (n, 1, dt.datetime(2026, 1, 1) + dt.timedelta(seconds=n), "books", "update", str(ref), f'{{"name": "{name}", "price": "5", "availability": ""}}')
        for n, (ref, name) in enumerate(asked)
    ]
    tables = [spark.createDataFrame(rows, SCHEMAS[name]) for rows, name in (([(*b[:2], None, *b[3:]) for b in books], "books"), (log, "record_changes"))]
    none = spark.createDataFrame([], "book_id long")
    spark.sparkContext.setJobGroup("chain", "a chain of renames")
    found = {r.change_id: r.outcome for r in changes.apply_book_changes(*tables, none, none).outcomes.collect()}
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain"))
    # The second record of the free chain asks for the name of the first, which has left it.
    holder, name_of, expected = {b[1]: b[0] for b in books}, {b[0]: b[1] for b in books}, {}
    for n, (ref, name) in enumerate(asked):
        name = name.lower().replace("ó", "o")
        free = holder.get(name, ref) == ref
        expected[n] = "applied" if free else "rejected"
        if free:
            del holder[name_of[ref]]
            holder[name], name_of[ref] = ref, name
    assert found == expected and set(expected.values()) == {"applied", "rejected"}
    assert jobs < LENGTH / 2
