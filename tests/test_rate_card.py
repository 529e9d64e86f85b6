"""The refreshed rate card against a recount in plain Python."""

import os

import pytest

from ledgerspark.operators import shipping
from ledgerspark.plans import operations
from ledgerspark.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_row_takes_the_newest_fitting_offer(spark, data_dir, tmp_path, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip("no such tables")
    t = Tables(spark, root)
    asked = {r.request_id: r for r in t.quote_log.drop("response").collect()}
    newest, unlisted = {}, set()
    bands = {}
    for r in t.rate_card.where("origin_area_id = 'AR0000001'").collect():
        bands.setdefault((r.destination_area_id, r.company.lower(), r.type.lower()), []).append(r)
    for s in shipping.unpack_quote_responses(t.quote_log).collect():
        if s.company is None or s.type is None or s.price is None:
            continue
        q = asked[s.request_id]
        service = (q.destination_area_id, s.company.lower(), s.type.lower())
        fitting = [r.pos for r in bands.get(service, []) if q.weight is not None and r.min_weight <= q.weight <= r.max_weight]
        for pos in fitting:
            offer = ((q.requested_at, s.request_id, -s.pos), s.price, s.estimation_day)
            newest[pos] = max(newest.get(pos, offer), offer, key=lambda o: o[0])
        if not fitting:
            unlisted.add((*service, q.weight))
    assert newest
    found = operations.refresh_rate_card(spark, root).collect()
    stored = {r.pos: r for r in t.rate_card.collect()}
    assert sorted(r.pos for r in found) == sorted(stored)
    for r in found:
        old = stored[r.pos]
        age, price, days = newest.get(r.pos, ((None,), old.price, old.estimation_day))
        assert (r.price, r.estimation_day, r.old_price, r.quoted_at) == (price, days, old.price, age[0])
    operations.write_refreshed_rate_card(spark, root, str(tmp_path / "new"))
    card = spark.read.parquet(str(tmp_path / "new" / "rate_card"))
    again = shipping.refresh_rate_card(card, t.quote_log)
    assert card.columns == t.rate_card.columns and again.where("not price <=> old_price").count() == 0
    listed = spark.read.parquet(str(tmp_path / "new" / "unlisted_offers"))
    assert {tuple(r)[:4] for r in listed.collect()} == unlisted
