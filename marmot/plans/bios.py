"""Document-collection jobs over the ``bios`` table of a folder.

Every job starts from the loaded collection (integer award years, id kind and
numeric id; ``bios_load`` stores it).  Reports: award_counts,
award_org_year_counts, distinct_award_orgs, ids_by_birth_year,
birth_year_id_chunks (the same in lists of bounded length), bio_id_range,
bio_count, bio_with_max_id, contrib_popularity, find_bio_by_name,
bios_with_contrib, award_after_year(_any), few_awards_or_contrib,
first_name_regex_sorted, two_awards_in_year, contrib_peers, contrib_peer_chunks (the
same in lists of bounded length), first_bio_by_org, bios_change_report (what a
batch of edits added, removed and changed).
Search: text_postings (stored index), search_term, search_phrase,
text_search_union, bios_search_ranked (best matches of several words).  Edits return the whole collection after the change:
bios_insert, bio_rekey, contrib_push, set_comments, unset_death,
delete_bios_with_award_year, pull_awards_of_year, update_first_award,
copy_contribs, delete_bios_by_ids, bios_unify_award_names (one spelling for
each award and organisation), and bios_update_replay for the whole
sequence.  Jobs that must persist their result write it below the session's
shared folder and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marmot.operators import documents as q
from marmot.operators import updates as u
from marmot.operators.changes import changed_fields
from marmot.operators.spellings import standard_spellings, unify_award_names
from marmot.session import fresh_path
from marmot.sources.documents import new_documents, read_bios
from marmot.sources.materialize import materialize

AWARD = "Renqua Medal"
AFTER_YEAR = 1976
CONTRIB = "Mor"
FEW_AWARDS = 3
PERSON = ("Junrud", "Mihor")
COMMENTED = ("Morpir", "Poltev")
COMMENTS = ["taught in three schools", "kept bees", "lived by the sea"]
NAME_PATTERN = "Jo*"
YEAR_WITH_TWO = 2001
ANCHOR_ID = "3"
ORG = "KESREN"
DELETE_YEAR = 2011
FIRST_AWARD_BY = "MI"
FIRST_AWARD_YEAR = 1965
COPY_FROM, COPY_TO = "3", "30"
DELETE_IDS = ["20", "30"]
REKEY = ("5", "999999999990")
TERM = "Renqua"
PHRASE = "renqua medal"
UNION_TERM, UNION_PHRASE = "hallum", "isttas prize"
PUSHED = "OOP"
QUERY = "Renqua engineer Mor"

NEW_DOCS = [
    {"_id": "999999999991", "awards": [("Renqua Medal", 1977, "MI")]},
    {"_id": "999999999992", "name": ("Vorost", "Wenwen", None),
     "awards": [("Renqua Medal", 1963, "MI"), ("Isttas  Prize", 1966, "KESREN")]},
]

# The document, organisation and year of an edit to a single award, and the
# name of which only the first person gets a contribution.
SINGLE_ID, SINGLE_AWARD = "30", ("MI", 1965)
FIRST_OF_NAME = ("Tasrud", "Mihor")


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_bios(spark, base_dir)


def bios_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return materialize(_docs(spark, base_dir), fresh_path(spark, "bios-loaded"),
                       cluster_by=("_id",))


def award_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return materialize(q.award_counts(_docs(spark, base_dir)),
                       fresh_path(spark, "award-counts"))


def award_org_year_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.award_org_year_counts(_docs(spark, base_dir))


def distinct_award_orgs(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.distinct_award_orgs(_docs(spark, base_dir))


def ids_by_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.ids_by_birth_year(_docs(spark, base_dir))


def birth_year_id_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.birth_year_id_chunks(_docs(spark, base_dir))


def bio_id_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.bio_id_range(_docs(spark, base_dir))


def bio_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.bio_count(_docs(spark, base_dir))


def bio_with_max_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.bio_with_max_id(_docs(spark, base_dir))


def contrib_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.contrib_popularity(_docs(spark, base_dir))


def find_bio_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.find_bio_by_name(_docs(spark, base_dir), *PERSON)


def bios_with_contrib(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.bios_with_contrib(_docs(spark, base_dir), CONTRIB)


def award_after_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.award_after_year(_docs(spark, base_dir), AWARD, AFTER_YEAR, same_element=True)


def award_after_year_any(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.award_after_year(_docs(spark, base_dir), AWARD, AFTER_YEAR, same_element=False)


def few_awards_or_contrib(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.few_awards_or_contrib(_docs(spark, base_dir), FEW_AWARDS, CONTRIB)


def first_name_regex_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.first_name_regex_sorted(_docs(spark, base_dir), NAME_PATTERN)


def two_awards_in_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.two_awards_in_year(_docs(spark, base_dir), YEAR_WITH_TWO, 2)


def contrib_peers(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.contrib_peers(_docs(spark, base_dir), ANCHOR_ID)


def contrib_peer_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.contrib_peer_chunks(_docs(spark, base_dir), ANCHOR_ID)


def bios_change_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What pulls, an award update, a push, deletions and inserts do to the collection, one after another."""
    before = _docs(spark, base_dir)
    after = u.update_first_award(u.pull_awards_of_year(before, DELETE_YEAR), FIRST_AWARD_BY, FIRST_AWARD_YEAR)
    after = u.delete_ids(u.push(after, u.match_name(*PERSON), "contribs", PUSHED), DELETE_IDS)
    return changed_fields(before, u.insert(after, new_documents(spark, NEW_DOCS)), "_id")


def first_bio_by_org(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.first_bio_by_org(_docs(spark, base_dir), ORG)


def text_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return materialize(q.text_postings(_docs(spark, base_dir)),
                       fresh_path(spark, "text-postings"), cluster_by=("term", "_id"))


def search_term(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.search_term(q.text_postings(_docs(spark, base_dir)), TERM)


def search_phrase(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.search_phrase(_docs(spark, base_dir), PHRASE)


def text_search_union(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.text_search_union(_docs(spark, base_dir), UNION_TERM, UNION_PHRASE)


def bios_search_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.search_ranked(_docs(spark, base_dir), QUERY)


def bios_unify_award_names(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = _docs(spark, base_dir)
    spellings = materialize(standard_spellings(docs), fresh_path(spark, "award-spellings"))
    return materialize(unify_award_names(docs, spellings), fresh_path(spark, "bios-unified"))


def bios_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = _docs(spark, base_dir)
    return materialize(u.insert(docs, new_documents(spark, NEW_DOCS)),
                       fresh_path(spark, "bios-inserted"))


def bio_rekey(spark: SparkSession, base_dir: str) -> DataFrame:
    return materialize(u.rekey(_docs(spark, base_dir), *REKEY), fresh_path(spark, "bios-rekeyed"))


def contrib_push(spark: SparkSession, base_dir: str) -> DataFrame:
    return u.push(_docs(spark, base_dir), u.match_name(*PERSON), "contribs", PUSHED)


def set_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return u.set_string_array(_docs(spark, base_dir), u.match_name(*COMMENTED), "comments",
                              COMMENTS)


def unset_death(spark: SparkSession, base_dir: str) -> DataFrame:
    return u.unset_field(_docs(spark, base_dir), "death")


def delete_bios_with_award_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return u.delete_with_award_year(_docs(spark, base_dir), DELETE_YEAR)


def pull_awards_of_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return u.pull_awards_of_year(_docs(spark, base_dir), DELETE_YEAR)


def update_first_award(spark: SparkSession, base_dir: str) -> DataFrame:
    return u.update_first_award(_docs(spark, base_dir), FIRST_AWARD_BY, FIRST_AWARD_YEAR)


def bios_single_document_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = u.update_first_award(_docs(spark, base_dir), *SINGLE_AWARD, where=F.col("_id") == SINGLE_ID)
    return materialize(u.push_to_first(docs, u.match_name(*FIRST_OF_NAME), "contribs", PUSHED),
                       fresh_path(spark, "bios-edited"))


def copy_contribs(spark: SparkSession, base_dir: str) -> DataFrame:
    return u.add_to_set_from(_docs(spark, base_dir), COPY_FROM, COPY_TO)


def delete_bios_by_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return u.delete_ids(_docs(spark, base_dir), DELETE_IDS)


def bios_update_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole edit sequence in order, with its reports, then the final collection.

    Rekey, insert, reports on awards and names, push, set comments, peers,
    regex report, distinct organisations, unset death, pull a year's awards,
    positional award update, set-union copy, reports on ids, delete the
    inserted ids, count.  Reports are written beside the final collection;
    the collection is stored after every few edits so the lineage stays short.
    """
    out = fresh_path(spark, "bios-replay")
    reports: dict[str, DataFrame] = {}
    docs = _docs(spark, base_dir)
    docs = u.rekey(docs, *REKEY)
    docs = materialize(u.insert(docs, new_documents(spark, NEW_DOCS)), f"{out}/step-1")
    reports["award_after_year"] = q.award_after_year(docs, AWARD, AFTER_YEAR)
    reports["few_awards_or_contrib"] = q.few_awards_or_contrib(docs, FEW_AWARDS, CONTRIB)
    reports["find_bio_by_name"] = q.find_bio_by_name(docs, *PERSON)
    docs = u.push(docs, u.match_name(*PERSON), "contribs", PUSHED)
    docs = materialize(u.set_string_array(docs, u.match_name(*COMMENTED), "comments", COMMENTS),
                       f"{out}/step-2")
    reports["contrib_peers"] = q.contrib_peers(docs, ANCHOR_ID)
    reports["first_name_regex_sorted"] = q.first_name_regex_sorted(docs, NAME_PATTERN)
    reports["distinct_award_orgs"] = q.distinct_award_orgs(docs)
    docs = u.unset_field(docs, "death")
    docs = u.pull_awards_of_year(docs, DELETE_YEAR)
    docs = u.update_first_award(docs, FIRST_AWARD_BY, FIRST_AWARD_YEAR)
    docs = materialize(u.add_to_set_from(docs, COPY_FROM, COPY_TO), f"{out}/step-3")
    reports["two_awards_in_year"] = q.two_awards_in_year(docs, YEAR_WITH_TWO, 2)
    reports["bio_with_max_id"] = q.bio_with_max_id(docs)
    reports["first_bio_by_org"] = q.first_bio_by_org(docs, ORG)
    docs = u.delete_ids(docs, [d["_id"] for d in NEW_DOCS])
    reports["bio_count"] = q.bio_count(docs)
    for name, report in reports.items():
        report.write.parquet(f"{out}/reports/{name}")
    return materialize(docs, f"{out}/collection")


# SQL statements of the read-only queries.  ``b`` is the loaded collection.
LOADED_SQL = (
    "WITH b AS (SELECT _id, CASE WHEN regexp_full_match(_id, '[0-9a-fA-F]{24}') "
    "THEN 'oid' ELSE 'num' END AS id_kind, CASE WHEN NOT regexp_full_match(_id, "
    "'[0-9a-fA-F]{24}') THEN TRY_CAST(_id AS BIGINT) END AS id_num, name, title, birth, "
    "death, contribs, list_transform(awards, lambda a: {'award': a.award, 'year': CASE WHEN "
    "regexp_full_match(trim(a.year, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(a.year, ' \t') "
    "AS INTEGER) END, 'by': a.by}) AS awards, comments FROM bios) ")

_ORDER = "(id_kind = 'oid'), id_num NULLS FIRST, _id"

BIOS_LOAD_SQL = LOADED_SQL + "SELECT * FROM b"

AWARD_COUNTS_SQL = (LOADED_SQL + "SELECT a.award AS award, count(*) AS n FROM "
                    "(SELECT unnest(awards) AS a FROM b) WHERE a.award IS NOT NULL GROUP BY 1")

AWARD_ORG_YEAR_COUNTS_SQL = (LOADED_SQL + "SELECT a.by AS by, a.year AS year, count(*) AS n "
                             "FROM (SELECT unnest(awards) AS a FROM b) GROUP BY 1, 2")

DISTINCT_AWARD_ORGS_SQL = (LOADED_SQL + "SELECT DISTINCT a.by AS by FROM "
                           "(SELECT unnest(awards) AS a FROM b) WHERE a.by IS NOT NULL")

IDS_BY_BIRTH_YEAR_SQL = (LOADED_SQL + "SELECT CAST(coalesce(year(birth), -1) AS INTEGER) AS year, "
                         "count(*) AS n, list(_id ORDER BY " + _ORDER + ") AS ids FROM b "
                         "GROUP BY 1")

BIO_ID_RANGE_SQL = (LOADED_SQL + "SELECT (SELECT _id FROM b ORDER BY " + _ORDER + " LIMIT 1) "
                    "AS min_id, (SELECT _id FROM b ORDER BY (id_kind = 'oid') DESC, id_num DESC "
                    "NULLS LAST, _id DESC LIMIT 1) AS max_id")

BIO_COUNT_SQL = LOADED_SQL + "SELECT count(*) AS n FROM b"

BIO_WITH_MAX_ID_SQL = (LOADED_SQL + "SELECT * FROM b ORDER BY (id_kind = 'oid') DESC, "
                       "id_num DESC NULLS LAST, _id DESC LIMIT 1")

CONTRIB_POPULARITY_SQL = (
    LOADED_SQL + "SELECT contribution, people, CAST(row_number() OVER (ORDER BY people DESC, "
    "contribution COLLATE \"C\") AS INTEGER) AS pos FROM (SELECT c AS contribution, "
    "count(DISTINCT _id) AS people FROM (SELECT _id, unnest(contribs) AS c FROM b) GROUP BY c)")

FIND_BIO_BY_NAME_SQL = (LOADED_SQL + "SELECT _id, name, contribs FROM b "
                        "WHERE name.first = 'Junrud' AND name.last = 'Mihor'")

BIOS_WITH_CONTRIB_SQL = (LOADED_SQL + "SELECT _id, name, contribs FROM b "
                         "WHERE coalesce(list_contains(contribs, 'Mor'), false)")

AWARD_AFTER_YEAR_SQL = (
    LOADED_SQL + "SELECT _id, name, awards FROM b WHERE coalesce(len(list_filter(awards, "
    "lambda a: a.award = 'Renqua Medal' AND a.year > 1976)) > 0, false)")

AWARD_AFTER_YEAR_ANY_SQL = (
    LOADED_SQL + "SELECT _id, name, awards FROM b WHERE coalesce(len(list_filter(awards, "
    "lambda a: a.award = 'Renqua Medal')) > 0 AND len(list_filter(awards, lambda a: a.year > 1976)) > 0, "
    "false)")

FEW_AWARDS_OR_CONTRIB_SQL = (
    LOADED_SQL + "SELECT _id, CAST(coalesce(len(awards), 0) AS INTEGER) AS n_awards, contribs "
    "FROM b WHERE coalesce(len(awards), 0) < 3 OR coalesce(list_contains(contribs, 'Mor'), false)")

FIRST_NAME_REGEX_SORTED_SQL = (
    LOADED_SQL + "SELECT CAST(row_number() OVER (ORDER BY name.last COLLATE \"C\" NULLS LAST, "
    + _ORDER + ") AS INTEGER) AS pos, _id, name.first AS first, name.last AS last FROM b "
    "WHERE coalesce(regexp_matches(name.first, 'Jo*'), false)")

TWO_AWARDS_IN_YEAR_SQL = (
    LOADED_SQL + "SELECT _id, name.first AS first, name.last AS last, n FROM (SELECT *, "
    "CAST(len(list_filter(awards, lambda a: a.year = 2001)) AS INTEGER) AS n FROM b) WHERE n >= 2")

CONTRIB_PEERS_SQL = (
    LOADED_SQL + ", held AS (SELECT DISTINCT _id, id_kind, id_num, name, unnest(contribs) AS c "
    "FROM b) SELECT c AS contribution, list(CASE WHEN name IS NULL THEN NULL ELSE "
    "{'first': name.first, 'last': name.last} END ORDER BY " + _ORDER + ") AS people "
    "FROM held WHERE c IN (SELECT unnest(contribs) FROM b WHERE _id = '3') GROUP BY c")

FIRST_BIO_BY_ORG_SQL = (
    LOADED_SQL + "SELECT _id, name, awards FROM b WHERE coalesce(len(list_filter(awards, "
    "lambda a: a.by = 'KESREN')) > 0, false) ORDER BY " + _ORDER + " LIMIT 1")

_VALUES = (
    ", v AS (SELECT _id, unnest(list_concat([name.first, name.last, name.aka, title], "
    "coalesce(contribs, []), coalesce(comments, []), coalesce(list_transform(awards, "
    "lambda a: a.award), []), coalesce(list_transform(awards, lambda a: a.by), []))) AS s FROM b) ")

TEXT_POSTINGS_SQL = (
    LOADED_SQL + _VALUES + "SELECT DISTINCT unnest(regexp_extract_all(lower(s), "
    "'[\\p{L}\\p{N}]+')) AS term, _id FROM v WHERE s IS NOT NULL")

SEARCH_TERM_SQL = (
    "SELECT DISTINCT _id FROM (" + TEXT_POSTINGS_SQL + ") WHERE term = 'renqua'")

SEARCH_PHRASE_SQL = (
    LOADED_SQL + _VALUES + "SELECT DISTINCT _id FROM v WHERE contains(lower(s), 'renqua medal')")

TEXT_SEARCH_UNION_SQL = (
    "WITH t AS (SELECT DISTINCT _id FROM (" + TEXT_POSTINGS_SQL + ") WHERE term = 'hallum'), "
    "p AS (" + LOADED_SQL.replace("WITH b AS", "SELECT * FROM (WITH b AS") + _VALUES
    + "SELECT DISTINCT _id FROM v WHERE contains(lower(s), 'isttas prize'))) "
    "SELECT _id, 'term' AS matched_by FROM t UNION ALL "
    "SELECT _id, 'phrase' FROM p WHERE _id NOT IN (SELECT _id FROM t)")

BIOS_SEARCH_RANKED_SQL = (
    LOADED_SQL + _VALUES + """,
t AS (SELECT _id, unnest(regexp_extract_all(s, '[\\p{L}\\p{N}]+')) AS term FROM v WHERE s IS NOT NULL),
f AS (SELECT _id, lower(term) AS term, count(*) AS f FROM t GROUP BY ALL),
l AS (SELECT b._id, b.id_kind, b.id_num, coalesce(sum(f), 0) AS len FROM b LEFT JOIN f USING (_id) GROUP BY ALL),
d AS (SELECT term, count(*) AS d FROM f WHERE term IN ('renqua', 'engineer', 'mor') GROUP BY term),
n AS (SELECT count(*) AS n, avg(len) AS avg FROM l),
r AS (
  SELECT _id, id_kind, id_num,
         round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len / avg))), 6) AS score
  FROM f JOIN d USING (term) JOIN l USING (_id), n GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY score DESC, """ + _ORDER + """) AS INTEGER) AS rank, _id, score
FROM r QUALIFY rank <= 20""")

UNSET_DEATH_SQL = (LOADED_SQL + "SELECT _id, id_kind, id_num, name, title, birth, contribs, "
                   "awards, comments FROM b")

DELETE_BIOS_BY_IDS_SQL = LOADED_SQL + "SELECT * FROM b WHERE _id NOT IN ('20', '30')"

DELETE_BIOS_WITH_AWARD_YEAR_SQL = (
    LOADED_SQL + "SELECT * FROM b WHERE NOT coalesce(len(list_filter(awards, "
    "lambda a: a.year = 2011)) > 0, false)")

PULL_AWARDS_OF_YEAR_SQL = (
    LOADED_SQL + "SELECT _id, id_kind, id_num, name, title, birth, death, contribs, "
    "list_filter(awards, lambda a: NOT coalesce(a.year = 2011, false)) AS awards, comments FROM b")

CONTRIB_PUSH_SQL = (
    LOADED_SQL + "SELECT _id, id_kind, id_num, name, title, birth, death, CASE WHEN "
    "coalesce(name.first = 'Junrud' AND name.last = 'Mihor', false) THEN "
    "list_append(coalesce(contribs, []), 'OOP') ELSE contribs END AS contribs, awards, "
    "comments FROM b")

SET_COMMENTS_SQL = (
    LOADED_SQL + "SELECT _id, id_kind, id_num, name, title, birth, death, contribs, awards, "
    "CASE WHEN coalesce(name.first = 'Morpir' AND name.last = 'Poltev', false) THEN "
    "['taught in three schools', 'kept bees', 'lived by the sea'] ELSE comments END AS comments "
    "FROM b")
