import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marmot.functions.text import terms
from marmot.operators import documents as q
from marmot.operators import updates as u
from marmot.operators.spellings import standard_spellings, unify_award_names
from marmot.plans import bios
from marmot.sources.documents import id_order, load_bios, new_documents, read_bios
from tests.oracle import assert_same

CASES = [
    ("bios_load", bios.BIOS_LOAD_SQL),
    ("award_counts", bios.AWARD_COUNTS_SQL),
    ("award_org_year_counts", bios.AWARD_ORG_YEAR_COUNTS_SQL),
    ("distinct_award_orgs", bios.DISTINCT_AWARD_ORGS_SQL),
    ("ids_by_birth_year", bios.IDS_BY_BIRTH_YEAR_SQL),
    ("bio_id_range", bios.BIO_ID_RANGE_SQL),
    ("bio_count", bios.BIO_COUNT_SQL),
    ("bio_with_max_id", bios.BIO_WITH_MAX_ID_SQL),
    ("contrib_popularity", bios.CONTRIB_POPULARITY_SQL),
    ("find_bio_by_name", bios.FIND_BIO_BY_NAME_SQL),
    ("bios_with_contrib", bios.BIOS_WITH_CONTRIB_SQL),
    ("award_after_year", bios.AWARD_AFTER_YEAR_SQL),
    ("award_after_year_any", bios.AWARD_AFTER_YEAR_ANY_SQL),
    ("few_awards_or_contrib", bios.FEW_AWARDS_OR_CONTRIB_SQL),
    ("first_name_regex_sorted", bios.FIRST_NAME_REGEX_SORTED_SQL),
    ("two_awards_in_year", bios.TWO_AWARDS_IN_YEAR_SQL),
    ("contrib_peers", bios.CONTRIB_PEERS_SQL),
    ("first_bio_by_org", bios.FIRST_BIO_BY_ORG_SQL),
    ("text_postings", bios.TEXT_POSTINGS_SQL),
    ("search_term", bios.SEARCH_TERM_SQL),
    ("search_phrase", bios.SEARCH_PHRASE_SQL),
    ("text_search_union", bios.TEXT_SEARCH_UNION_SQL),
    ("bios_search_ranked", bios.BIOS_SEARCH_RANKED_SQL),
    ("unset_death", bios.UNSET_DEATH_SQL),
    ("delete_bios_by_ids", bios.DELETE_BIOS_BY_IDS_SQL),
    ("delete_bios_with_award_year", bios.DELETE_BIOS_WITH_AWARD_YEAR_SQL),
    ("pull_awards_of_year", bios.PULL_AWARDS_OF_YEAR_SQL),
    ("contrib_push", bios.CONTRIB_PUSH_SQL),
    ("set_comments", bios.SET_COMMENTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert_same(getattr(bios, name)(spark, base), base, sql)


RAW = ("_id string, name struct<first:string,last:string,aka:string>, title string, "
       "birth timestamp, death timestamp, contribs array<string>, "
       "awards array<struct<award:string,year:string,by:string>>, comments array<string>")


def _docs(spark):
    # made-up documents for the test
    rows = [
        ("1", ("Ann", "Lee", None), None, None, None, ["C++", "Simula", "C++"],
         [("Prize", " 2001", "MI"), ("Prize", "2001", "MI "), ("Medal", "unknown", "MI")], None),
        ("30", ("Bob", "Ray", None), None, None, None, None,
         [("Medal", "1960", "WPI"), ("Medal", "1961", "WPI")], None),
        ("3", None, None, None, None, ["Simula", "Lisp", "Simula"], None, None),
        ("5f0000000000000000000001", ("Cy", "Zed", None), None, None, None, [], [], None),
    ]
    return load_bios(spark.createDataFrame(rows, RAW))


def test_years_and_id_kinds(spark):
    got = {r["_id"]: r for r in _docs(spark).collect()}
    assert [a["year"] for a in got["1"]["awards"]] == [2001, 2001, None]
    assert got["5f0000000000000000000001"]["id_kind"] == "oid"
    assert got["30"]["id_num"] == 30


def test_copy_contribs_is_idempotent_and_keeps_repeats(spark):
    docs = _docs(spark)
    once = u.add_to_set_from(docs, "3", "1")
    twice = u.add_to_set_from(once, "3", "1")
    got = {r["_id"]: r["contribs"] for r in twice.collect()}
    assert got["1"] == ["C++", "Simula", "C++", "Lisp"]
    assert sorted(once.collect()) == sorted(twice.collect())
    into_null = {r["_id"]: r["contribs"] for r in u.add_to_set_from(docs, "3", "30").collect()}
    assert into_null["30"] == ["Simula", "Lisp"]


def test_update_first_award_only_first(spark):
    got = {r["_id"]: r["awards"] for r in u.update_first_award(_docs(spark), "WPI", 1965).collect()}
    assert [a["year"] for a in got["30"]] == [1965, 1961]
    assert [a["year"] for a in got["1"]] == [2001, 2001, None]


def test_two_awards_counts_trimmed_years(spark):
    got = q.two_awards_in_year(_docs(spark), 2001, 2).collect()
    assert [(r["_id"], r["n"]) for r in got] == [("1", 2)]


def test_insert_and_rekey_refuse_clash(spark):
    docs = _docs(spark)
    with pytest.raises(u.IdClash):
        u.insert(docs, new_documents(spark, [{"_id": "30"}]))
    with pytest.raises(u.IdClash):
        u.rekey(docs, "1", "3")
    assert u.rekey(docs, "404", "9").count() == 4
    rekeyed = {r["_id"]: r for r in u.rekey(docs, "5f0000000000000000000001", "9").collect()}
    assert rekeyed["9"]["id_kind"] == "num" and rekeyed["9"]["id_num"] == 9


def test_delete_vs_pull(spark):
    docs = _docs(spark)
    assert {r["_id"] for r in u.delete_with_award_year(docs, 2001).collect()} == {
        "30", "3", "5f0000000000000000000001"}
    pulled = {r["_id"]: r["awards"] for r in u.pull_awards_of_year(docs, 2001).collect()}
    assert [a["award"] for a in pulled["1"]] == ["Medal"] and pulled["3"] is None


def test_phrase_does_not_span_fields(spark):
    rows = [("1", ("National", "Medal", None), None, None, None, None, None, None)]
    docs = load_bios(spark.createDataFrame(rows, RAW))
    assert q.search_phrase(docs, "national medal").count() == 0
    assert q.search_phrase(docs, "NATIONAL").count() == 1


def test_replay_applies_every_edit(spark, sf0001):
    """The final collection equals the input with each edit done by hand."""
    want = {r["_id"]: r.asDict(recursive=True) for r in read_bios(spark, sf0001).collect()}
    old, new = bios.REKEY
    if old in want:
        want[new] = {**want.pop(old), "_id": new}
    for doc in want.values():
        name = (doc["name"] or {}).get("first"), (doc["name"] or {}).get("last")
        if name == bios.PERSON:
            doc["contribs"] = (doc["contribs"] or []) + [bios.PUSHED]
        if name == bios.COMMENTED:
            doc["comments"] = list(bios.COMMENTS)
        if doc["awards"] is not None:
            doc["awards"] = [a for a in doc["awards"] if a["year"] != bios.DELETE_YEAR]
            for award in doc["awards"]:
                if award["by"] == bios.FIRST_AWARD_BY:
                    award["year"] = bios.FIRST_AWARD_YEAR
                    break
    source, target = want.get(bios.COPY_FROM), want.get(bios.COPY_TO)
    if source and target and source["contribs"]:
        held = target["contribs"] or []
        target["contribs"] = held + [c for c in dict.fromkeys(source["contribs"]) if c not in held]
    final = bios.bios_update_replay(spark, sf0001)
    assert "death" not in final.columns
    got = {r["_id"]: r.asDict(recursive=True) for r in final.collect()}
    assert got.keys() == want.keys()
    for key, doc in got.items():
        for field in ("name", "contribs", "comments", "awards"):
            assert doc[field] == want[key][field], (key, field)


def test_single_document_edits(spark, sf001):
    before = {r["_id"]: r for r in read_bios(spark, sf001).collect()}
    after = {r["_id"]: r for r in bios.bios_single_document_edits(spark, sf001).collect()}
    assert before.keys() == after.keys()
    changed = {key for key in before if before[key] != after[key]}
    first = read_bios(spark, sf001).filter(u.match_name(*bios.FIRST_OF_NAME)).orderBy(*id_order()).first()
    assert changed <= {"30", first["_id"] if first else "30"}
    if first:
        assert after[first["_id"]]["contribs"] == (first["contribs"] or []) + [bios.PUSHED]


def test_inserted_documents_are_complete(spark, sf0001):
    after = {r["_id"]: r.asDict(recursive=True) for r in bios.bios_insert(spark, sf0001).collect()}
    assert len(after) == read_bios(spark, sf0001).count() + len(bios.NEW_DOCS)
    for doc in bios.NEW_DOCS:
        stored = after[doc["_id"]]
        assert stored["id_kind"] is not None and stored["contribs"] == doc.get("contribs")
        assert (stored["name"] or {}).get("last") == _last_name(doc)


def _last_name(doc):
    name = doc.get("name")
    return name.get("last") if isinstance(name, dict) else name[1] if name else None


def test_terms_split_before_lower_casing(spark):
    row = spark.createDataFrame([("İstanbul Émile-2",)], "s string").select(terms("s")).first()
    assert row[0] == ["İstanbul".lower(), "émile", "2"]


def test_json_documents_load_like_parquet(spark, sf0001, scratch):
    import os

    from marmot.sources.documents import read_bios_json

    path = os.path.join(scratch, "bios-json")
    spark.read.parquet(f"{sf0001}/bios.parquet").write.json(path)
    assert sorted(read_bios_json(spark, path).collect()) == sorted(
        read_bios(spark, sf0001).collect())


def test_numeric_json_year_reads_as_text(spark, scratch):
    import os

    from marmot.sources.documents import read_bios_json

    path = os.path.join(scratch, "one.json")
    with open(path, "w") as f:
        # made-up document for the test
        f.write('{"_id": "1", "awards": [{"award": "A", "year": 2011, "by": "X"}, '
                '{"award": "B", "year": " 2001", "by": "Y"}]}\n')
    row = read_bios_json(spark, path).first()
    assert [a["year"] for a in row["awards"]] == [2011, 2001]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_second_parameter_runs(spark, request, folder):
    base = request.getfixturevalue(folder)
    docs = read_bios(spark, base)
    assert_same(q.few_awards_or_contrib(docs, 4, "Mor"), base,
                bios.FEW_AWARDS_OR_CONTRIB_SQL.replace("< 3", "< 4"))
    assert_same(q.first_name_regex_sorted(docs, "^Jun"), base,
                bios.FIRST_NAME_REGEX_SORTED_SQL.replace("'Jo*'", "'^Jun'"))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_unified_award_names(spark, request, folder):
    base = request.getfixturevalue(folder)
    before = {row._id: row for row in read_bios(spark, base).collect()}
    unified = bios.bios_unify_award_names(spark, base)
    assert unified.columns == read_bios(spark, base).columns
    counts = {"award": Counter(), "by": Counter()}
    for row in before.values():
        for one in row.awards or []:
            counts["award"][one.award] += 1
            counts["by"][one.by] += 1
    plain = lambda name: re.sub(r"\s+", " ", name.lower()).strip()
    best = {field: {} for field in counts}
    for field, found in counts.items():
        for name, n in sorted((name, n) for name, n in found.items() if name is not None):
            if n > best[field].get(plain(name), ("", 0))[1]:
                best[field][plain(name)] = (name, n)
    standard = lambda field, name: None if name is None else best[field][plain(name)][0]
    rows = unified.collect()
    assert len(rows) == len(before)
    for row in rows:
        old = before[row._id]
        want = None if old.awards is None else [
            (standard("award", one.award), one.year, standard("by", one.by)) for one in old.awards]
        assert (None if row.awards is None else [tuple(one) for one in row.awards]) == want
        assert row.asDict() | {"awards": None} == old.asDict() | {"awards": None}
    again = unify_award_names(unified, standard_spellings(unified))
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))


def test_ranked_search_of_odd_queries(spark):
    docs = _docs(spark)
    assert q.search_ranked(docs, " ,. ").count() == 0 and q.search_ranked(docs, "nowhere").count() == 0
    assert q.search_ranked(docs.limit(0), "simula").count() == 0
    assert [row._id for row in q.search_ranked(docs, "SIMULA simula", k=1).collect()] == ["3"]
