"""Toxicity scores from boosted trees over a few dense features, calibrated to probabilities."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.texts import map_texts, read_table, saved

#: Insults, in lower case.
INSULTS = frozenset("""
    arsehole asshole bastard bitch clown creep cretin degenerate disgusting dumb dumbass fool
    freak garbage idiot idiotic idiots imbecile jerk loser losers moron moronic morons parasite
    pathetic pig retard retarded rubbish scum scumbag shit slut stupid subhuman trash ugly
    vermin whore worthless
    abschaum arschloch dummkopf idioten trottel versager widerlich
    abruti connard crétin débile imbécile merde ordure salaud
    basura cabrón escoria estúpido idiota imbécil inútil mierda
""".split())
#: Words that address the reader.
SECOND_PERSON = frozenset("you your yours you're youre u ur yourself du dich dir dein deine tu te toi ton vous votre tus usted ustedes".split())
NEAR = 5

EDGES = ".,;:!?\"'()[]{}<>|#$%&*~_-/\\=+"
PLAIN = str.maketrans("0134578@$!", "oieastbasi", ".*-_+~'|#%&")

TRAINING_ROWS = 20_000
THRESHOLD = 0.3

#: The learned lexicon holds words cut to this many letters, so inflected forms count together.
STEM = 5
#: A stem is learned if it stands in this many toxic texts and its log-odds reach the weight.
LEAST_TEXTS = 3
LEAST_WEIGHT = 1.5
LEXICON_SIZE = 5_000


def stems(words: list[str]) -> list[str]:
    """The beginnings of ``words`` without punctuation around them."""
    return [w.strip(EDGES)[:STEM] for w in words]


def features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """Length, densities of listed insults and of the stems in ``lexicon``, nearness to the
    second person, capitals and punctuation."""
    text = text or ""
    words = text.lower().split()
    n = max(len(words), 1)
    plain = hidden = near = odd = 0
    for i, word in enumerate(words):
        insult = False
        if not word.isalpha():
            bare = word.strip(EDGES)
            insult = bare in INSULTS
            if not insult and not bare.isalpha():
                odd += 1
                if len(bare) < 30 and bare.translate(PLAIN) in INSULTS:
                    hidden += 1
                    insult = True
                    plain -= 1
        elif word in INSULTS:
            insult = True
        if insult:
            plain += 1
            near += any(w.strip(EDGES) in SECOND_PERSON for w in words[max(i - NEAR, 0) : i + NEAR + 1])
    learned = [lexicon[s] for s in stems(words) if s in lexicon]
    letters = max(sum(map(len, words)), 1)
    capitals = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = sum(map(text.count, EDGES))
    return [math.log1p(len(words)), (plain + hidden) / n, float(min(plain + hidden, 50)), hidden / n, float(min(hidden, 50)), near / n,
            float(min(near, 50)), capitals / letters, text.count("!") / n, text.count("?") / n, marks / n, odd / n,
            sum(learned) / math.sqrt(n), len(learned) / n, float(min(len(learned), 50)), max(learned, default=0.0)]


@dataclass(frozen=True)
class ToxicityModel:
    """Learned stems, boosted trees and their calibration; without trees every score is ``constant``."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float = 0.0

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with the column ``text`` replaced by ``score``, between 0 and 1."""
        kept = [c for c in docs.columns if c != text]
        if self.trees is None:
            return docs.select(*kept, F.lit(self.constant).alias("score"))
        raw = self.trees.transform(with_features(docs, self.lexicon, text))
        raw = raw.withColumn("raw", vector_to_array("probability")[1])
        return self.calibration.transform(raw).select(*kept, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def with_features(docs: DataFrame, lexicon: dict[str, float], text: str = "text") -> DataFrame:
    """``docs`` with the column ``text`` replaced by the vector ``features``."""
    made = map_texts(docs, text, {"features": "array<double>"}, lambda texts: [(features(x, lexicon),) for x in texts])
    return made.withColumn("features", array_to_vector("features"))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, seed: int = 7) -> DataFrame:
    """``text``, ``label`` and ``order`` of at most ``rows`` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1 are left out. An id that several rows share counts once for each label.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("double").alias("label")).distinct()
    order = F.xxhash64(F.lit(seed), "doc_id")
    chosen = known.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn("order", order).orderBy("order", "label").limit(rows)
    texts = docs.join(F.broadcast(saved(chosen, "labelled-ids")), "doc_id")
    return saved(texts.groupBy("doc_id", "label", "order").agg(F.min("text").alias("text")).drop("doc_id"), "labelled-texts")


def learn_lexicons(sample: DataFrame, parts: list[str]) -> list[dict[str, float]]:
    """For each SQL condition in ``parts``: the stems typical of toxic texts among those rows, with their log-odds."""
    found = map_texts(sample, "text", {"stems": "array<string>"}, lambda texts: [(sorted(set(stems((x or "").lower().split()))),) for x in texts])
    sums = [F.count_if(F.expr(f"label = {y} and {part}")).alias(f"n{i}_{y}") for i, part in enumerate(parts) for y in (0, 1)]
    texts = sample.agg(*sums).first()
    often = " or ".join(f"n{i}_1 >= {LEAST_TEXTS}" for i in range(len(parts)))
    counts = saved(found.withColumn("stem", F.explode("stems")).where("stem <> ''").groupBy("stem").agg(*sums).where(often), "stems")
    lexicons = []
    for i in range(len(parts)):
        rate = [(F.col(f"n{i}_{y}") + 0.5) / (texts[f"n{i}_{y}"] + 1.0) for y in (0, 1)]
        weighed = counts.where(f"n{i}_1 >= {LEAST_TEXTS}").select("stem", F.log(rate[1] / rate[0]).alias("weight"))
        typical = weighed.where(F.col("weight") >= LEAST_WEIGHT).orderBy(F.desc("weight"), "stem").limit(LEXICON_SIZE)
        lexicons.append({r["stem"]: r["weight"] for r in typical.collect()})
    return lexicons


def train(sample: DataFrame, seed: int = 7) -> ToxicityModel:
    """Fit on all rows of ``sample``, as :func:`labelled_sample` returns them.

    Each half of the rows gets its features from stems learned on the other half, so that the
    trees see them as they will be in new texts; the model keeps those of all rows. Two thirds
    grow the trees, the rest calibrates their scores by isotonic regression. With one kind of
    label, the score is that label; without any it is 0.
    """
    grows = F.pmod("order", F.lit(3)) != 0
    seen = sample.agg(F.count("*"), F.min("label"), F.max("label"), F.count_if(grows), F.count_if(~grows)).first()
    if seen[1] == seen[2] or not seen[3] or not seen[4]:
        return ToxicityModel({}, None, None, seen[1] if seen[0] and seen[1] == seen[2] else 0.0)
    halves = ["pmod(order, 2) = 0", "pmod(order, 2) = 1"]
    first, second, lexicon = learn_lexicons(sample, [*halves, "true"])
    frame = saved(with_features(sample.where(halves[0]), second).union(with_features(sample.where(halves[1]), first)), "features")
    trees = GBTClassifier(maxDepth=3, maxIter=15, stepSize=0.2, minInstancesPerNode=5, seed=seed).fit(frame.where(grows))
    rest = trees.transform(frame.where(~grows)).select("label", vector_to_array("probability")[1].alias("raw"))
    return ToxicityModel(lexicon, trees, IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(rest))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: str = "true", threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` for every row of ``docs`` (``doc_id``, ``text``).

    Learns from the rows of ``labels`` (``doc_id``, ``toxic``) whose ``doc_id`` meets the SQL
    condition ``learn``. Scores depend on the text alone: repeated rows, null texts and null
    ids are scored like any other, a null text like an empty one. Empty tables give no rows,
    or scores of 0 if only the labels are missing. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    model = train(labelled_sample(docs, labels.where(learn)))
    return model.score(docs).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_query(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document; a quarter of the labels is held out of training."""
    scored = score_toxicity(read_table(spark, base, "documents"), read_table(spark, base, "labels"), "crc32(cast(doc_id as string)) % 4 <> 2")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
