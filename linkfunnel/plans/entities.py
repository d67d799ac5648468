"""Which listings of the providers' catalogues are the same institution.

Names are first reduced to a core: legal additions go, common abbreviations
are written out. Listings with one core are one institution. Cores are then
compared where they may belong together: one typing error apart, with a bank
number in common, or with a rare word and the postcode in common. Each pair is
scored by name, postcode and bank numbers, which can speak for or against it.

Links don't simply add up to clusters, as one wrong link would then join two
institutions. Every core follows only its best link, and only to a core with
more listings. So a name that resembles two institutions joins one of them and
never ties both together. Postcodes and bank numbers count as a core's own only
if enough of its listings hold them, so a single wrong listing moves nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfunnel.functions.text import folded_name, letters_and_digits
from linkfunnel.session import staged
from linkfunnel.sources.events import EventTables

# Common short forms in names of banks, and the words they stand for.
SHORT_FORMS = {
    "assn": "association",
    "bk": "bank",
    "brkg": "brokerage",
    "cmnty": "community",
    "cu": "credit union",
    "fcu": "federal credit union",
    "fed": "federal",
    "finl": "financial",
    "invest": "investments",
    "mtg": "mortgage",
    "natl": "national",
    "svcs": "services",
    "svgs": "savings",
    "tr": "trust",
}
# Additions that tell nothing about which institution it is. A leading "the" can tell two apart.
ADDITIONS = r"(?:,? (?:inc|corp|llc|ltd)\.?| \(us\)| - online banking)+$"
# Bank numbers have nine digits; one digit over and over stands for a missing number.
BANK_NUMBER = r"^(?!(.)\1*$)[0-9]{9}$"


def matched(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join two tables that grow with the catalogues, without a broadcast.

    Names and their keys pack into small files but unpack to many times that
    size, which a broadcast would hold in the driver's memory.
    """
    return left.join(right.hint("merge"), on, how)


def core_words(folded: Column) -> Column:
    """The words of a folded name that say which institution it is, short forms written out."""
    text = F.regexp_replace(F.regexp_replace(folded, ADDITIONS, ""), r"\bs ?& ?l\b", "savings loan")
    words = F.array_remove(F.split(F.regexp_replace(text, "[.'’]", ""), r"[^\p{L}\p{N}]+"), "")
    full = F.create_map(*(F.lit(x) for pair in SHORT_FORMS.items() for x in pair))
    return F.flatten(F.transform(words, lambda word: F.split(F.coalesce(F.try_element_at(full, word), word), " ")))


def named_listings(listings: DataFrame) -> DataFrame:
    """Add ``name_key`` (letters and digits of the name) and ``words`` and ``core`` (the reduced name).

    Names are worked on once each. A listing without a name gets a core of its own.
    """
    names = listings.select("institution_name").where("institution_name is not null").distinct()
    names = names.withColumn("folded", folded_name(F.col("institution_name")))
    words = core_words(F.col("folded"))
    names = names.select("institution_name", letters_and_digits(F.col("folded")).alias("name_key"), words.alias("words"))
    core = F.coalesce(F.nullif(F.array_join("words", ""), F.lit("")), F.concat(F.lit("#"), F.col("listing_id").cast("string")))
    return matched(listings, names, "institution_name", "left").withColumn("core", core)


def core_profiles(named: DataFrame) -> DataFrame:
    """Per core: its listings, words, commonest postcode, all bank numbers and those on a quarter of the listings that have any."""
    base = named.groupBy("core").agg(F.count("*").alias("listings"), F.mode("postcode", True).alias("place"), F.min("words").alias("words"))
    valid = F.filter(F.array_distinct("routing_numbers"), lambda number: number.rlike(BANK_NUMBER))
    held = named.select("core", valid.alias("numbers")).where(F.size("numbers") > 0)
    numbered = held.groupBy("core").agg(F.count("*").alias("numbered"))
    each = held.select("core", F.explode("numbers").alias("number")).groupBy("core", "number").agg(F.count("*").alias("n"))
    own = F.when(F.col("n") * 4 >= F.col("numbered"), F.col("number"))
    numbers = matched(each, numbered, "core").groupBy("core").agg(F.collect_set("number").alias("numbers"), F.collect_set(own).alias("own_numbers"))
    none = F.array().cast("array<string>")
    return matched(base, numbers, "core", "left").select(
        "core", "listings", "place", "words", F.coalesce("numbers", none).alias("numbers"), F.coalesce("own_numbers", none).alias("own_numbers")
    )


def _sharing(keys: DataFrame, most: int | None = None) -> DataFrame:
    """Pairs of cores with a ``key`` in common; keys of over ``most`` cores say nothing and are left out."""
    if most is not None:
        few = keys.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n").between(2, most))
        keys = matched(keys, few.select("key"), "key", "left_semi")
    # With the core renamed on both sides they have the same plan, so the keys are worked out and shuffled once.
    one, other = (keys.withColumnRenamed("core", name) for name in ("one", "other"))
    return matched(one, other, "key").where("one != other").select(F.col("one").alias("core"), "other")


def candidates(profiles: DataFrame, most: int) -> DataFrame:
    """Pairs of cores worth comparing, in both directions.

    Cores one typing error apart agree once a letter is left out of one or
    both, so they meet under a common key, not by comparing all names.
    """
    core = F.col("core")
    without = F.transform(F.sequence(F.lit(1), F.length(core)), lambda i: F.concat(F.substring(core, F.lit(1), i - 1), F.substring(core, i + 1, F.length(core))))
    long_enough = profiles.where((F.length("core") > 4) & ~core.startswith("#"))
    typed = long_enough.select("core", F.explode(F.array_distinct(F.concat(F.array(core), without))).alias("key"))
    numbers = profiles.select("core", F.explode("own_numbers").alias("key"))
    words = profiles.where("words is not null").select("core", "place", F.explode(F.array_distinct("words")).alias("word"))
    rare = words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") <= most)
    placed = matched(words.where("place is not null"), rare, "word", "left_semi").select("core", F.concat_ws("|", "word", "place").alias("key"))
    hashed = typed.select("core", F.xxhash64("key").alias("key"))
    return _sharing(hashed).unionByName(_sharing(numbers, most)).unionByName(_sharing(placed)).distinct()


def scored_links(profiles: DataFrame, most: int = 50) -> DataFrame:
    """Links from a core to one with more listings, with a score of at least 2.

    Names one typing error apart give 2, otherwise similar ones 1. The same
    postcode gives 1 unless over ``most`` cores share it; different ones take
    2. Each bank number in common gives 1, up to 2; none in common takes 1.
    What is missing on either side counts as nothing.
    """
    crowded = profiles.groupBy("place").agg(F.count("*").alias("n")).where(F.col("n") > most).select("place", F.lit(True).alias("crowded"))
    known = profiles.drop("words").join(crowded, "place", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    other = known.select(*(F.col(name).alias(f"other_{name}") for name in known.columns)).withColumnRenamed("other_core", "other")
    pairs = matched(matched(candidates(profiles, most), known, "core"), other, "other")
    larger = F.struct(-F.col("other_listings"), F.col("other")) < F.struct(-F.col("listings"), F.col("core"))
    distance = F.levenshtein("core", "other")
    letters = lambda name: F.array_sort(F.split(name, ""))
    one_error = (distance <= 1) | ((distance == 2) & (letters("core") == letters("other")))
    similar = distance <= 0.2 * F.greatest(F.length("core"), F.length("other"))
    nameless = F.col("core").startswith("#") | F.col("other").startswith("#")
    name = F.when(nameless, 0).when(one_error, 2).when(similar, 1).otherwise(0)
    place = F.when(F.col("place") != F.col("other_place"), -2).when((F.col("place") == F.col("other_place")) & ~F.col("crowded"), 1).otherwise(0)
    common = F.size(F.array_intersect("own_numbers", "other_own_numbers"))
    apart = (F.size("numbers") > 0) & (F.size("other_numbers") > 0) & ~F.arrays_overlap("numbers", "other_numbers")
    number = F.when(apart, -1).otherwise(F.least(common, F.lit(2)))
    scored = pairs.where(larger).select("core", "other", "other_listings", (name + place + number).alias("score"))
    return scored.where("score >= 2")


def followed(links: DataFrame) -> DataFrame:
    """Each linked core with the core at the end of its best links, as ``core, head``.

    Heads are replaced by their own heads until nothing changes, which takes
    about as many rounds as the logarithm of the longest way.
    """
    best = F.max_by("other", F.struct("score", "other_listings", "other"))
    heads = staged(links.groupBy("core").agg(best.alias("head")), "heads")
    while True:
        further = heads.select(F.col("core").alias("head"), F.col("head").alias("further"))
        moved = staged(matched(heads, further, "head", "left").select("core", F.coalesce("further", "head").alias("head"), "further"), "heads")
        heads = moved.select("core", "head")
        if moved.where("further is not null").isEmpty():
            return heads


def institution_entities(listings: DataFrame, most: int = 50) -> DataFrame:
    """Every listing with its institution.

    ``entity_id`` is the institution's smallest listing id and ``entity_name``
    the commonest spelling of its most listed name. ``name_key`` holds the
    letters and digits of the listing's own name, for matching other tables.
    ``most`` is how many names may share a bank number, a word or a postcode
    for it to say anything about who they are.
    """
    named = staged(named_listings(listings), "listings")
    heads = followed(scored_links(staged(core_profiles(named), "cores"), most))
    joined = matched(named, heads, "core", "left").withColumn("head", F.coalesce("head", "core"))
    spelled = F.mode(F.when(F.col("core") == F.col("head"), F.col("institution_name")), True)
    entities = joined.groupBy("head").agg(F.min("listing_id").alias("entity_id"), spelled.alias("entity_name"))
    return matched(joined, entities, "head").select("listing_id", "entity_id", "entity_name", "institution_name", "data_provider", "postcode", "name_key")


def provider_code(name: Column) -> Column:
    """A data provider's code in lower case, without white space around it."""
    return F.regexp_replace(F.lower(name), r"^\s+|\s+$", "")


def untried_providers(entities: DataFrame, events: EventTables, facts: DataFrame) -> DataFrame:
    """Providers that list an institution with connections but through which nobody has tried it.

    Events belong to each institution that has a listing of their name, by
    letters and digits. Events are first counted per name and provider. Those
    small counts are stored, as names and counts are both needed of them, and
    else all events would be read, and all facts built, a second time.
    """
    entities = staged(entities.select("entity_id", "name_key", "data_provider"), "entities")
    known = entities.where("name_key is not null").select("name_key", "entity_id").distinct()

    def of_entity(counts: DataFrame) -> DataFrame:
        names = counts.select("institution_name").where("institution_name is not null").distinct()
        keys = names.select("institution_name", letters_and_digits(folded_name(F.col("institution_name"))).alias("name_key"))
        return matched(matched(counts, keys, "institution_name"), known, "name_key")

    provider = provider_code(F.col("data_provider")).alias("data_provider")
    attempted = staged(events.selected.select("institution_name", provider).distinct(), "attempted")
    tried = of_entity(attempted).select("entity_id", "data_provider").distinct()
    totals = facts.groupBy("institution_name").agg(F.count("*").alias("n"), F.count_if(F.col("successful_connection") == 0).alias("quick"))
    totals = staged(totals, "totals")
    connected = of_entity(totals).groupBy("entity_id").agg(F.sum("n").alias("connections"), F.sum("quick").alias("quick_drops"))
    listed = entities.select("entity_id", provider).where("data_provider is not null").groupBy("entity_id", "data_provider").agg(F.count("*").alias("listings"))
    return matched(matched(listed, tried, ["entity_id", "data_provider"], "left_anti"), connected, "entity_id")
