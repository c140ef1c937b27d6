"""Queries and bulk updates on nested person documents ("bios").

A collection is a DataFrame with one row per document: ``_id``, a ``name``
sub-document, dates, and arrays of strings and of award sub-documents.
Finds are filters; updates return a new collection instead of changing rows
in place, so a failed job never leaves a half-updated table.  "First" means
the lowest ``_id``.  A person is chosen with a one-row aggregate, which is the
only thing broadcast, so no document list ever passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_COLUMNS = ("_id", "name", "birth", "death", "contribs", "awards", "comments")


def _full_name_known() -> Column:
    return F.col("name.first").isNotNull() & F.col("name.last").isNotNull()


def first_named_person(docs: DataFrame) -> DataFrame:
    """One row ``(pf, pl)``: the name of the lowest-_id document with both name parts."""
    return (docs.filter(_full_name_known())
                .agg(F.min_by("name", "_id").alias("p"))
                .select(F.col("p.first").alias("pf"), F.col("p.last").alias("pl")))


def _person_df(docs: DataFrame, who: DataFrame | tuple[str, str] | None) -> DataFrame:
    if who is None:
        return first_named_person(docs)
    if isinstance(who, tuple):
        return docs.sparkSession.createDataFrame([who], "pf string, pl string")
    return who


def named(docs: DataFrame, who: DataFrame | tuple[str, str] | None = None) -> DataFrame:
    """Documents whose name equals the person's exactly (a NULL part never matches)."""
    p = F.broadcast(_person_df(docs, who))
    cond = (F.col("name.first") == F.col("pf")) & (F.col("name.last") == F.col("pl"))
    return docs.join(p, cond, "left_semi")


def find_by_field(docs: DataFrame, field: str, value) -> DataFrame:
    """Documents whose ``field`` equals ``value`` exactly.

    ``value`` may be a dict for a sub-document such as ``name``: every part
    must be equal, and a NULL part never matches.  A dotted ``field`` reaches
    into sub-documents.
    """
    if isinstance(value, dict):
        cond = F.lit(True)
        for key, part in value.items():
            cond = cond & (F.col(f"{field}.{key}") == F.lit(part))
    else:
        cond = F.col(field) == F.lit(value)
    return docs.filter(F.coalesce(cond, F.lit(False)))


def find_by_value(docs: DataFrame, who: DataFrame | tuple[str, str] | None = None) -> DataFrame:
    """Whole documents whose ``name`` sub-document equals the person's name."""
    return named(docs, who)


def find_by_size_or_member(docs: DataFrame, fewer_than: int = 3, member: str = "FP") -> DataFrame:
    """Documents with fewer than ``fewer_than`` awards or with ``member`` among contribs.

    A NULL awards array fails the size test; the member test is exact.
    """
    small = F.col("awards").isNotNull() & (F.size("awards") < fewer_than)
    has = F.coalesce(F.array_contains("contribs", member), F.lit(False))
    return docs.filter(small | has)


def find_with_field(docs: DataFrame, field: str = "awards") -> DataFrame:
    """Documents where ``field`` is present; an empty array counts, NULL does not."""
    return docs.filter(F.col(field).isNotNull())


def find_one_by_element(docs: DataFrame, array: str = "awards", field: str = "by",
                        value: str = "ACM") -> DataFrame:
    """The lowest-_id document having an array element whose ``field`` equals ``value``."""
    hit = F.exists(array, lambda e: e[field] == F.lit(value))
    return docs.filter(F.coalesce(hit, F.lit(False))).orderBy("_id").limit(1)


def extreme_id_document(docs: DataFrame, largest: bool = True) -> DataFrame:
    """The whole document with the largest (or smallest) ``_id``."""
    order = F.col("_id").desc() if largest else F.col("_id").asc()
    return docs.orderBy(order).limit(1)


def distinct_nested(docs: DataFrame, array: str = "awards", field: str = "by") -> DataFrame:
    """Distinct non-NULL values of ``field`` inside the ``array`` sub-documents."""
    return (docs.select(F.explode(F.col(array)[field]).alias(field))
                .filter(F.col(field).isNotNull()).distinct())


def award_counts(docs: DataFrame, by_award: bool = True) -> DataFrame:
    """How often each award was given, repeats within a document included.

    With ``by_award=False`` the result is the number of documents that have
    an awards field, as one row with a NULL award.
    """
    if not by_award:
        return find_with_field(docs, "awards").agg(F.count(F.lit(1)).alias("count")) \
            .select(F.lit(None).cast("string").alias("award"), "count")
    return (docs.select(F.explode("awards").alias("a"))
                .groupBy(F.col("a.award").alias("award")).agg(F.count(F.lit(1)).alias("count")))


def repeat_winners(docs: DataFrame, year: int = 2001, at_least: int = 2) -> DataFrame:
    """Names with at least ``at_least`` awards in ``year``, grouped by whole name."""
    awards = docs.select("name", F.explode("awards").alias("a")).filter(F.col("a.year") == year)
    return (awards.groupBy("name").agg(F.count(F.lit(1)).alias("count"))
                  .filter(F.col("count") >= at_least))


def ids_by_birth_year(docs: DataFrame) -> DataFrame:
    """``(birth_year, ids)``: sorted distinct ids per UTC birth year."""
    year = F.expr("year(to_utc_timestamp(birth, current_timezone()))")
    return (docs.filter(F.col("birth").isNotNull())
                .groupBy(year.cast("int").alias("birth_year"))
                .agg(F.sort_array(F.collect_set("_id")).alias("ids")))


def people_sharing_contribs(docs: DataFrame, who: DataFrame | tuple[str, str] | None = None) -> DataFrame:
    """For each contribution of one person, the sorted names of everyone listing it.

    The person's contributions come from the highest-_id document carrying
    the person's name.  Every occurrence in any document's contribs counts
    once in ``people``; names sort by first then last, NULLs first.
    """
    mine = (named(docs, who).agg(F.max_by("contribs", "_id").alias("c"))
            .select(F.explode(F.array_distinct("c")).alias("contrib")))
    return _names_by_contrib(docs, mine)


def people_sharing_contribs_named(docs: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """The same for a person given by name: the highest-_id document of that name that lists a contribution.

    Without a name, it is the highest-_id document with a full name and a contribution.
    """
    person = F.col("name.first").isNotNull() & F.col("name.last").isNotNull() & F.exists("contribs", lambda c: c.isNotNull())
    if first is not None:
        person = person & (F.col("name.first") == first)
    if last is not None:
        person = person & (F.col("name.last") == last)
    mine = (docs.filter(person).agg(F.max_by("contribs", "_id").alias("c"))
            .select(F.explode(F.array_distinct("c")).alias("contrib")))
    return _names_by_contrib(docs, mine)


def _names_by_contrib(docs: DataFrame, mine: DataFrame) -> DataFrame:
    listed = docs.select("name", F.explode("contribs").alias("contrib"))
    sharing = listed.join(F.broadcast(mine), "contrib", "left_semi")
    # collect_list skips NULLs, so each name is wrapped in a struct that is
    # never NULL; sorting the wrappers still puts a NULL name first.
    wrapped = F.sort_array(F.collect_list(F.struct(F.col("name").alias("n"))))
    return sharing.groupBy("contrib").agg(F.transform(wrapped, lambda w: w["n"]).alias("people"))


# ------------------------------------------------------------------- updates

def insert_documents(docs: DataFrame, new: DataFrame) -> DataFrame:
    """Append new documents; one whose ``_id`` already exists is skipped.

    Among new documents sharing an ``_id`` the smallest one is kept, so the
    result does not depend on row order.
    """
    cols = [c for c in DOC_COLUMNS if c in new.columns and c != "_id"]
    fresh = new.groupBy("_id").agg(F.min(F.struct(*cols)).alias("d")).select("_id", "d.*")
    fresh = fresh.join(docs.select("_id"), "_id", "left_anti")
    return docs.unionByName(fresh, allowMissingColumns=True)


def first_match_id(docs: DataFrame, who: DataFrame | tuple[str, str] | None = None) -> DataFrame:
    """One row ``(_id)``: the lowest id among documents with the person's name."""
    return named(docs, who).agg(F.min("_id").alias("_id"))


def _mark(docs: DataFrame, target: DataFrame) -> DataFrame:
    hit = F.broadcast(target.filter(F.col("_id").isNotNull()).select("_id", F.lit(True).alias("_hit")))
    return docs.join(hit, "_id", "left")


def push_element(docs: DataFrame, target: DataFrame, field: str = "contribs", value: str = "OOP") -> DataFrame:
    """Append ``value`` to ``field`` in the target document; a NULL array becomes ``[value]``."""
    marked = _mark(docs, target)
    empty = F.array().cast(docs.schema[field].dataType)
    updated = F.when(F.col("_hit"), F.array_append(F.coalesce(F.col(field), empty), F.lit(value)))
    return marked.withColumn(field, updated.otherwise(F.col(field))).drop("_hit")


def set_field(docs: DataFrame, target: DataFrame, field: str, value: Sequence[str]) -> DataFrame:
    """Set ``field`` (an array of strings) in the target document, replacing any value."""
    marked = _mark(docs, target)
    new_value = F.array(*[F.lit(v) for v in value]).cast("array<string>")
    return marked.withColumn(field, F.when(F.col("_hit"), new_value).otherwise(F.col(field))).drop("_hit")


def pull_elements(docs: DataFrame, field: str = "awards", year: int = 2011) -> DataFrame:
    """Remove elements whose ``year`` equals ``year`` from every document.

    Elements with a NULL year stay, an emptied array stays ``[]`` and a NULL
    array stays NULL.
    """
    keep = F.filter(field, lambda a: F.coalesce(a["year"] != F.lit(year), F.lit(True)))
    return docs.withColumn(field, keep)


def apply_updates(docs: DataFrame, new: DataFrame, member: str = "OOP",
                  comments: Sequence[str] = ("taught at three schools", "lived by the coast"),
                  pull_year: int = 2011) -> DataFrame:
    """Insert, push, set and pull, in that order, as one plan.

    The person is the first fully named document of the collection after the
    insert, and the push and set go to the first document with that name.
    """
    inserted = insert_documents(docs, new)
    target = first_match_id(inserted)
    pushed = push_element(inserted, target, "contribs", member)
    commented = set_field(pushed, target, "comments", comments)
    return pull_elements(commented, "awards", pull_year).select(*DOC_COLUMNS)
