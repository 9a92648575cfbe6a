"""Sentiment scoring. A text's tone is 1 for positive, 0 for neutral and -1 for negative.

A *scorer* takes a DataFrame with a ``text`` column and treats the other columns as the key. It returns the key columns
with a ``tone`` and a ``rejected`` flag. Rows with the same key are duplicates and count once. Blank and rejected texts
have a null tone. A scorer's ``version`` changes whenever its output may change, so stale stored tones can be detected.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreshock.functions.text import has_text
from foreshock.operators.fingerprint import fingerprint
from foreshock.operators.joins import SkewSafeLookup

# A valence sum s is normalised to (-1, 1) as s / sqrt(s * s + NORMALISATION_ALPHA); within NEUTRAL_BAND of 0 is neutral.
NORMALISATION_ALPHA = 15
NEUTRAL_BAND = 0.05

MODEL_WINDOW = 512
WINDOWS_PER_CALL = 32
LABEL_TO_TONE = {"positive": 1, "negative": -1, "neutral": 0}

TextModel = Callable[[list[str]], Sequence[str | float]]
"""Returns a label ('positive', 'neutral' or 'negative') for each text, or a score whose sign is the tone."""

ModelLoader = Callable[[], TextModel]


class LexiconScorer:
    """Scores a text by summing the ``valence`` of each ``word``. Also returns ``matched_words`` and ``compound``."""

    name = "lexicon"

    def __init__(self, lexicon: DataFrame):
        self._valences = SkewSafeLookup(lexicon.where(F.col("word") != ""), ["word"])

    @cached_property
    def version(self) -> str:
        return f"word list {fingerprint(self._valences.rows)}"

    def __call__(self, texts: DataFrame) -> DataFrame:
        key_cols = [name for name in texts.columns if name != "text"]
        tokens = F.split(F.lower(F.coalesce("text", F.lit(""))), r"\P{L}+")
        flagged_df = texts.withColumn("_scored", has_text(F.col("text")))
        words_df = flagged_df.select(
            *key_cols, "_scored", F.posexplode(tokens).alias("_place", "word")
        )
        is_first_token = F.col("_place") == 0
        valences_df = self._valences.join(words_df, "left").where(
            is_first_token | F.col("valence").isNotNull()
        )
        # Divide the sums by the number of copies instead of deduplicating first, to avoid shuffling the full texts.
        num_copies = F.count_if(is_first_token)
        totals_df = valences_df.groupBy(*key_cols).agg(
            (F.count("valence") / num_copies).cast("long").alias("matched_words"),
            F.when(
                F.bool_or("_scored"),
                F.coalesce(F.sum("valence"), F.lit(0.0)) / num_copies,
            ).alias("valence"),
        )
        valence = F.col("valence")
        compound = F.col("compound")
        normalised_df = totals_df.withColumn(
            "compound", valence / F.sqrt(valence * valence + NORMALISATION_ALPHA)
        )
        tone = (compound >= NEUTRAL_BAND).cast("int") - (
            compound <= -NEUTRAL_BAND
        ).cast("int")
        return normalised_df.drop("valence").withColumns(
            {"tone": tone, "rejected": F.lit(False)}
        )


class ModelScorer:
    """Scores texts with a model. ``load_model`` runs once per task.

    Most models accept only a few hundred characters, so each text is split into chunks of ``window`` characters, unless
    that is None. The tone is decided by a vote weighted by chunk length, and ties are neutral.

    If the model raises on a batch, the batch is bisected to isolate the failing chunks. Only the texts that contain
    those chunks are rejected.
    """

    name = "model"

    def __init__(
        self,
        load_model: ModelLoader,
        model_name: str,
        window: int | None = MODEL_WINDOW,
    ):
        def to_tone(prediction: str | float) -> int:
            if isinstance(prediction, str):
                return LABEL_TO_TONE.get(prediction.lower(), 0)
            return int(prediction > 0) - int(prediction < 0)

        def predict_tones(model: TextModel, chunks: Sequence[str]) -> list[int | None]:
            try:
                return [
                    to_tone(prediction)
                    for _, prediction in zip(chunks, model(list(chunks)), strict=True)
                ]
            except Exception:
                mid = len(chunks) // 2
            return (
                predict_tones(model, chunks[:mid]) + predict_tones(model, chunks[mid:])
                if mid
                else [None]
            )

        @F.pandas_udf("int")
        def classify(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = load_model()
            for batch in batches:
                non_null = batch.dropna()
                tones = [
                    tone
                    for chunks in batched(non_null, WINDOWS_PER_CALL)
                    for tone in predict_tones(model, chunks)
                ]
                yield pd.Series(tones, non_null.index, dtype="Int32").reindex(
                    batch.index
                )

        self.version = f"model {model_name} on {f'windows of {window}' if window else 'whole texts'}"
        self._classify = classify
        self._window = window

    def __call__(self, texts: DataFrame) -> DataFrame:
        key_cols = [name for name in texts.columns if name != "text"]
        chunks = (
            F.regexp_extract_all("text", F.lit(f"(?s).{{1,{self._window}}}"), 0)
            if self._window
            else F.array("text")
        )
        chunks_df = texts.distinct().select(
            *key_cols, F.explode_outer(F.filter(chunks, has_text)).alias("part")
        )
        votes_df = chunks_df.select(
            *key_cols,
            self._classify("part").alias("vote"),
            F.length("part").alias("weight"),
        )
        vote, weight = F.col("vote"), F.col("weight")
        negative, neutral, positive = (
            F.sum((vote == tone).cast("int") * weight) for tone in (-1, 0, 1)
        )
        is_positive = positive > F.greatest(negative, neutral)
        is_negative = negative > F.greatest(positive, neutral)
        is_rejected = F.count(vote) < F.count(weight)
        tone = F.when(~is_rejected, is_positive.cast("int") - is_negative.cast("int"))
        return votes_df.groupBy(*key_cols).agg(
            tone.alias("tone"), is_rejected.alias("rejected")
        )


class NullScorer:
    """Returns a null tone for every text, so that texts are still counted when no model or lexicon is available."""

    name = version = "none"

    def __call__(self, texts: DataFrame) -> DataFrame:
        return (
            texts.drop("text")
            .distinct()
            .withColumns({"tone": F.lit(None).cast("int"), "rejected": F.lit(False)})
        )


Scorer = LexiconScorer | ModelScorer | NullScorer
