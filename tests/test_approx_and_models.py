"""Approximate aggregates within their bounds, clusters and name groups against brute force, models by held-out checks."""

import unicodedata
from collections import Counter

import pytest

from tallyspark.plans import analytics
from tallyspark.sources.store import read_store


@pytest.fixture(scope="module")
def store(spark, data_dir):
    return read_store(spark, f"{data_dir}/sf0.01")


def test_identity_clusters_match_union_find(store):
    rows = store.clients.select("client_id", "phone", "account_number").collect()

    def phone_key(p):
        digits = "".join(ch for ch in (p or "") if "0" <= ch <= "9")
        return "phone:" + digits[-9:] if len(digits) >= 9 else None

    def account_key(a):
        k = "".join((a or "").split()).upper()
        return "account:" + k if k else None

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    owners = {}
    for r in rows:
        for key in (phone_key(r.phone), account_key(r.account_number)):
            if key:
                if key in owners:
                    a, b = find(owners[key]), find(r.client_id)
                    parent[max(a, b)] = min(a, b)
                else:
                    owners[key] = r.client_id
                    find(r.client_id)
    members = Counter(find(x) for x in parent)
    expected = {x: (find(x), members[find(x)]) for x in parent if members[find(x)] >= 2}
    got = {r.client_id: (r.cluster_id, r.cluster_size) for r in analytics.client_identity_clusters(store).collect()}
    assert got == expected


def test_duplicate_names_match_python_normalization(store):
    def key(name):
        folded = unicodedata.normalize("NFC", name).replace("’", "'").casefold()
        return " ".join(folded.split())

    ids = {}
    for r in store.clients.select("client_id", "company_name").collect():
        if r.company_name is not None:
            ids.setdefault(key(r.company_name), set()).add(r.client_id)
    expected = {k: sorted(v) for k, v in ids.items() if len(v) >= 2}
    got = {r.name_key: r.client_ids for r in analytics.duplicate_company_names(store).collect()}
    assert got == expected
