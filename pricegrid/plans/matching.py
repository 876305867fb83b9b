"""Cross-retailer product matching: label consensus, a learned pair matcher,
brand inference, similar-title search, and product clusters."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.functions import text as T
from pricegrid.operators import enrich as E
from pricegrid.operators.brands import tag_brands
from pricegrid.operators.catalog import title_dictionary
from pricegrid.operators.graph import connected_components
from pricegrid.operators.parallel import checkpoint
from pricegrid.operators.profiles import with_profiles
from pricegrid.sources import tables

# Words every beer title shares; they say nothing about which product it is.
GENERIC_WORDS = ("bia", "lon", "chai", "thung", "loc", "hop", "combo", "x", "ml", "cl", "l")


def match_label_consensus(spark: SparkSession, root: str) -> DataFrame:
    """Current judgement per labelled pair (latest labeled_at, then label_id) and whether judges disagreed."""
    labels = tables.match_labels(spark, root)
    latest = F.max_by(
        F.struct("left_source", "left_name", "right_source", "right_name", "same_product"), F.struct("labeled_at", "label_id")
    )
    return labels.groupBy("pair_id").agg(
        latest.alias("l"),
        F.count(F.lit(1)).alias("judgements"),
        (F.max(F.col("same_product").cast("int")) != F.min(F.col("same_product").cast("int"))).alias("disputed"),
    ).select("pair_id", "l.left_source", "l.left_name", "l.right_source", "l.right_name", "l.same_product", "judgements", "disputed")


def _volume_ml(nn: Column) -> Column:
    ml = F.regexp_extract(nn, r"([0-9]+) ?ml", 1)
    cl = F.regexp_extract(nn, r"(?:^| )([0-9]+) ?cl", 1)
    litres = F.regexp_extract(nn, r"(?:^| )([0-9]+)(?: ([0-9]))? ?l(?: |$)", 0)
    l_whole = F.regexp_extract(nn, r"(?:^| )([0-9]+)(?: ([0-9]))? ?l(?: |$)", 1)
    l_frac = F.regexp_extract(nn, r"(?:^| )([0-9]+)(?: ([0-9]))? ?l(?: |$)", 2)
    return (
        F.when(ml != "", ml.try_cast("double"))
        .when(cl != "", cl.try_cast("double") * 10.0)
        .when(litres != "", (l_whole.try_cast("double") + F.coalesce(l_frac.try_cast("double") / 10.0, F.lit(0.0))) * 1000.0)
    )


def _pack_count(nn: Column) -> Column:
    a = F.regexp_extract(nn, r"([0-9]+) (?:lon|chai)", 1)
    b = F.regexp_extract(nn, r"(?:thung|loc|hop) ([0-9]+)", 1)
    c = F.regexp_extract(nn, r"(?:^| )x ([0-9]+)", 1)
    return F.coalesce(F.when(a != "", a), F.when(b != "", b), F.when(c != "", c), F.lit("1")).try_cast("double")


def _words(nn: Column) -> Column:
    toks = F.array_distinct(F.split(nn, " "))
    return F.filter(toks, lambda t: ~t.isin(*GENERIC_WORDS) & ~t.rlike("^[0-9]+(ml|cl|l)?$") & (t != ""))


def _jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, inter.cast("double") / union.cast("double")).otherwise(F.lit(0.0))


def pair_features(pairs: DataFrame, left: str = "left_name", right: str = "right_name") -> DataFrame:
    """Case-, accent- and whitespace-insensitive features of a pair of titles."""
    d = pairs.withColumn("__l", T.normalized_title(left)).withColumn("__r", T.normalized_title(right))
    d = d.withColumn("__lw", _words(F.col("__l"))).withColumn("__rw", _words(F.col("__r")))
    lv, rv = _volume_ml(F.col("__l")), _volume_ml(F.col("__r"))
    lp, rp = _pack_count(F.col("__l")), _pack_count(F.col("__r"))
    d = d.select(
        "*",
        _jaccard(F.col("__lw"), F.col("__rw")).alias("f_words"),
        _jaccard(F.array_distinct(F.split("__l", " ")), F.array_distinct(F.split("__r", " "))).alias("f_tokens"),
        F.coalesce((lv == rv).cast("double"), F.lit(0.5)).alias("f_volume"),
        (lp == rp).cast("double").alias("f_pack"),
        (F.col("__l") == F.col("__r")).cast("double").alias("f_same_title"),
    )
    return d.withColumn("f_all", F.col("f_words") * F.col("f_volume") * F.col("f_pack")).drop("__l", "__r", "__lw", "__rw")


FEATURES = ["f_words", "f_tokens", "f_volume", "f_pack", "f_same_title", "f_all"]


def train_matcher(labelled: DataFrame):
    """Logistic regression over :func:`pair_features`; ``labelled`` carries ``same_product``."""
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(pair_features(labelled))
    data = data.withColumn("label", F.col("same_product").cast("double"))
    return LogisticRegression(maxIter=100, regParam=0.001).fit(data)


def score_pairs(model, pairs: DataFrame) -> DataFrame:
    """Adds ``score``, the estimated chance that both titles name the same product."""
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(pair_features(pairs))
    scored = model.transform(data)
    return scored.withColumn("score", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction", *FEATURES
    )


def learn_product_matcher(spark: SparkSession, root: str) -> DataFrame:
    """Train on the current judgements (every fifth pair held out) and score every pair."""
    current = match_label_consensus(spark, root)
    model = train_matcher(current.filter(F.col("pair_id") % 5 != 0))
    scored = score_pairs(model, current)
    return scored.select("pair_id", "score", (F.col("score") >= 0.5).alias("same_product_pred"))


def _ngrams(nn: Column, longest: int = 3) -> Column:
    """Distinct word n-grams (1..longest) of a matching title."""
    words = F.split(nn, " ")
    grams = [
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(words) - (n - 1), F.lit(1))),
            lambda i, n=n: F.array_join(F.slice(words, i, n), " "),
        )
        for n in range(1, longest + 1)
    ]
    return F.array_distinct(F.flatten(F.array(*grams)))


# Per-title predictions are broadcast to the cards only up to this many titles.
MAX_BROADCAST_TITLES = 2_000_000


def infer_missing_brands(spark: SparkSession, root: str, min_purity: float = 0.8, min_support: int = 2) -> DataFrame:
    """Predict a brand for cards the rules leave unbranded, from word n-grams of rule-tagged titles.

    Every n-gram (1 to 3 words) of the training titles gets the brand it most
    often comes with and its purity (the share of its cards with that brand).
    A title takes the brand of its purest n-gram (longer n-grams first on
    ties) if that purity and support are high enough, else no brand;
    confidence is that purity.

    Titles repeat heavily, so the rule, normalisation and n-gram work runs
    once per distinct title, weighted by its number of training cards; the
    per-title prediction then goes back to each target card by title, as a
    broadcast when the title table is proven small and as a shuffle join
    (with adaptive skew splitting for a hot title) otherwise.
    """
    rules = tables.brand_rules(spark, root)
    cards = tables.cards(spark, root).select("card_id", "name").distinct()
    held_out = F.col("card_id") % 10 == 0
    per_title = checkpoint(
        cards.groupBy("name").agg(F.count(F.when(~held_out, 1)).alias("train_cards"), F.count(F.when(held_out, 1)).alias("held_cards"))
    )
    titles = E.normalize_titles(tag_brands(per_title, rules, row_key="name")).filter(F.col("normalized_name") != "")
    grams = F.explode(_ngrams(F.col("normalized_name"))).alias("gram")
    train = titles.filter((F.col("brand") != "") & (F.col("train_cards") > 0))
    pair_counts = train.select(grams, "brand", "train_cards").groupBy("gram", "brand").agg(F.sum("train_cards").alias("n"))
    gram_stats = pair_counts.groupBy("gram").agg(
        F.max_by("brand", F.struct("n", "brand")).alias("gram_brand"), F.max("n").alias("support"), F.sum("n").alias("total")
    ).withColumn("purity", F.col("support").cast("double") / F.col("total").cast("double"))
    gram_stats = gram_stats.filter((F.col("purity") >= min_purity) & (F.col("support") >= min_support))
    targets = titles.filter((F.col("brand") == "") | (F.col("held_cards") > 0))
    matched = targets.select("name", grams).join(gram_stats, "gram")
    rank = F.struct("purity", F.size(F.split("gram", " ")).alias("words"), "support", F.col("gram_brand"))
    best = matched.groupBy("name").agg(F.max_by(F.struct("gram_brand", "purity"), rank).alias("b"))
    predicted = targets.select("name", (F.col("brand") == "").alias("unbranded")).join(best, "name", "left").select(
        "name",
        "unbranded",
        F.coalesce("b.gram_brand", F.lit("")).alias("predicted_brand"),
        F.coalesce("b.purity", F.lit(0.0)).alias("confidence"),
    )
    predicted = checkpoint(predicted)
    if predicted.limit(MAX_BROADCAST_TITLES + 1).count() <= MAX_BROADCAST_TITLES:
        predicted = F.broadcast(predicted)
    out = cards.join(predicted, "name").filter(F.col("unbranded") | held_out)
    return out.select("card_id", "predicted_brand", "confidence")


def similar_title_pairs(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of titles from different retailers whose token sets have Jaccard >= ``threshold``.

    Exact all-pairs search by prefix filtering: tokens are ordered rarest
    first (document frequency, then text), and two sets reaching the threshold
    must share a token among the first |x| - ceil(t|x|) + 1 of each, so only
    sets sharing such a rare token meet in the join. A pair is emitted only
    at the first prefix token the two sets share, so it appears once without
    a de-duplication shuffle, and it is verified on the spot by the exact
    Jaccard index of the full token sets.

    Titles with the same tokens, at several retailers or in another order, are
    one set in that search; its pairs are spelled out for the titles at the end.
    """
    known = [r.source_id for r in tables.retailers(spark, root).select("source_id").collect()]
    # Distinct (retailer, title) rows are few next to the cards; checkpointing
    # them lets normalisation run on the shuffled titles instead of being
    # pushed down into the card scan.
    titles = checkpoint(tables.cards(spark, root).select("source_id", "name").filter(F.col("source_id").isin(known)).distinct())
    items = E.normalize_titles(titles).select("source_id", "normalized_name").filter(F.col("normalized_name") != "").distinct()
    items = checkpoint(items.withColumn("toks", F.array_sort(F.array_distinct(F.split("normalized_name", " ")))))
    sets = checkpoint(items.select("toks").distinct().withColumn("set", F.monotonically_increasing_id()))
    exploded = sets.select("set", "toks", F.explode("toks").alias("tok"))
    freq = exploded.groupBy("tok").agg(F.count(F.lit(1)).alias("df"))
    ranked = exploded.join(freq, "tok").groupBy("set", "toks").agg(F.array_sort(F.collect_list(F.struct("df", "tok"))).alias("ordered"))
    size = F.size("toks")
    prefix = F.transform(F.slice("ordered", 1, size - F.ceil(size * F.lit(threshold)).cast("int") + 1), lambda e: e["tok"])
    # Checkpointed once: both sides of the join would otherwise recompute it.
    prefixed = checkpoint(ranked.select("set", "toks", prefix.alias("prefix")))
    entries = prefixed.select("*", F.explode("prefix").alias("tok"))
    a, b = entries.alias("a"), entries.alias("b")
    first_shared = F.element_at(F.array_intersect(F.col("a.prefix"), F.col("b.prefix")), 1)
    inter = F.size(F.array_intersect(F.col("a.toks"), F.col("b.toks"))).cast("double")
    union = F.size(F.array_union(F.col("a.toks"), F.col("b.toks"))).cast("double")
    pairs = a.join(b, F.col("a.tok") == F.col("b.tok")).filter(
        (F.col("a.set") < F.col("b.set"))
        & (F.least(F.size("a.toks"), F.size("b.toks")) >= F.lit(threshold) * F.greatest(F.size("a.toks"), F.size("b.toks")))
        & (F.col("a.tok") == first_shared)
    )
    pairs = pairs.select(F.col("a.set").alias("a"), F.col("b.set").alias("b"), (inter / union).alias("jaccard")).filter(F.col("jaccard") >= threshold)
    pairs = pairs.unionByName(sets.select(F.col("set").alias("a"), F.col("set").alias("b"), F.lit(1.0).alias("jaccard")))
    members = checkpoint(items.join(sets, "toks").select("set", F.struct("source_id", "normalized_name").alias("title")))
    side = lambda name: members.select(F.col("set").alias(name), F.col("title").alias(f"{name}_title"))
    met = pairs.join(side("a"), "a").join(side("b"), "b").filter(
        (F.col("a_title.source_id") != F.col("b_title.source_id")) & ((F.col("a") != F.col("b")) | (F.col("a_title") < F.col("b_title")))
    )
    return met.select(F.least("a_title", "b_title").alias("l"), F.greatest("a_title", "b_title").alias("r"), "jaccard").select(
        F.col("l.source_id").alias("left_source"),
        F.col("l.normalized_name").alias("left_name"),
        F.col("r.source_id").alias("right_source"),
        F.col("r.normalized_name").alias("right_name"),
        "jaccard",
    )


def product_groups(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of listings linked by a shared matching title or a fully specified product key."""
    cat = tables.catalog(spark, root).select(
        F.concat_ws("|", "source", "code").alias("node"), "source", "code", "normalized_name", "product_key"
    )
    nodes = cat.select("node", "source", "code").distinct()
    by_title = cat.filter(F.coalesce(F.col("normalized_name"), F.lit("")) != "").select("node", F.concat(F.lit("t:"), "normalized_name").alias("attr"))
    by_key = cat.filter(F.size(F.split(F.coalesce("product_key", F.lit("")), "_")) == 3).select("node", F.concat(F.lit("k:"), "product_key").alias("attr"))
    own = nodes.select("node", F.concat(F.lit("n:"), "node").alias("attr"))
    comps = connected_components(by_title.unionByName(by_key).unionByName(own))
    sized = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return nodes.join(comps, "node").join(sized, "component").select(
        "source", "code", F.col("component").alias("group_id"), "group_size"
    )


def resolve_products_across_retailers(spark: SparkSession, root: str, threshold: float = 0.6) -> DataFrame:
    """A cross-retailer product id per card: its exact product key, or that of the title the learned matcher finds for it.

    A card whose key names brand, volume and pack is that product. A card whose
    title leaves some of them out takes the product of the most similar title of
    another retailer that the matcher accepts, whose volume and pack agree with
    what its own title says and whose brand the title names, with or without accents. Titles are never chained, so a product
    never joins cards that are known to differ. A card without a title stays alone.
    """
    current = match_label_consensus(spark, root)
    model = train_matcher(current)
    pairs = similar_title_pairs(spark, root, threshold).select("left_name", "right_name").distinct()
    cards = with_profiles(tables.cards(spark, root), tables.retailers(spark, root)).filter("r_known")
    # Titles are few next to the cards, so every title rule runs once per title, and
    # cards carry only the number of what their title says.
    said = ["normalized_name", "product_key", "brand", "capacity", "raw_packing", "packing"]
    titles = title_dictionary(cards, tables.brand_rules(spark, root))
    kinds = checkpoint(titles.groupBy(*said).agg(F.collect_list("title_key").alias("title_keys")).withColumn("kind", F.monotonically_increasing_id()))
    complete = F.size(F.split("product_key", "_")) == 3
    named_kinds = kinds.select(*said).filter("normalized_name != ''")
    both = pairs.unionByName(pairs.select(F.col("right_name").alias("left_name"), F.col("left_name").alias("right_name"))).distinct()
    both = both.select(F.col("left_name").alias("normalized_name"), F.col("right_name").alias("other"))
    known = named_kinds.filter(complete).select(F.col("normalized_name").alias("other"), *[F.col(c).alias(f"other_{c}") for c in ("product_key", "brand", "capacity", "packing")])
    agree = lambda mine, own, theirs: (F.coalesce(F.col(mine), F.lit("")) == "") | (F.lower(own) == F.lower(theirs))
    spaced = lambda text: F.concat(F.lit(" "), text, F.lit(" "))
    named = F.contains(spaced(F.col("normalized_name")), spaced(T.normalized_title("other_brand")))
    same_brand = F.when(F.coalesce("brand", F.lit("")) == "", named).otherwise(F.lower("brand") == F.lower("other_brand"))
    # The matcher reads both titles of a pair, so it judges only pairs that what the titles say allows.
    possible = checkpoint(
        named_kinds.filter(~complete)
        .join(both, "normalized_name")
        .join(known, "other")
        .filter(same_brand & agree("capacity", "capacity", "other_capacity") & agree("raw_packing", "packing", "other_packing"))
        .select("normalized_name", "product_key", "other", "other_product_key")
        .distinct()
    )
    found = (
        score_pairs(model, possible.withColumnsRenamed({"normalized_name": "left_name", "other": "right_name"}))
        .filter(F.col("score") >= 0.5)
        .groupBy(F.col("left_name").alias("normalized_name"), "product_key")
        .agg(F.max(F.struct("score", "other_product_key")).alias("best"))
        .select("normalized_name", "product_key", F.concat(F.lit("k:"), "best.other_product_key").alias("found_id"))
    )
    own = F.when(complete, F.concat(F.lit("k:"), "product_key")).otherwise(
        F.coalesce("found_id", F.concat(F.lit("t:"), "normalized_name", F.lit("|"), "product_key"))
    )
    ids = checkpoint(kinds.join(found, ["normalized_name", "product_key"], "left").select("kind", "title_keys", "normalized_name", "product_key", own.alias("title_id")))
    small = F.broadcast if (ids.select(F.sum(F.size("title_keys"))).first()[0] or 0) <= MAX_BROADCAST_TITLES else lambda table: table
    numbers = ids.select("kind", F.explode("title_keys").alias("title_key"))
    cards = cards.select("card_id", "source_id", T.col_or_empty("name").alias("title_key")).join(small(numbers), "title_key")
    cards = cards.select("card_id", "source_id", "kind").distinct().join(small(ids.drop("title_keys")), "kind")
    alone = F.concat(F.lit("c:"), "card_id")
    return cards.select("card_id", "source_id", "normalized_name", "product_key", F.when(F.col("normalized_name") == "", alone).otherwise(F.col("title_id")).alias("product_id"))
