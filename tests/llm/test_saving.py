"""Test that models produce identical results after a save/load round trip."""

import pytest

from riskloom.llm.context_mixing import ContextMixer
from riskloom.llm.kneser_ney import KneserNeyModel
from riskloom.llm.language import LanguageIdentifier
from riskloom.llm.toxicity import ToxicityModel
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows

# The (fit, predict) functions for each model.
MODELS = {
    "toxicity": (
        lambda df: ToxicityModel.fit(df.filter("lang = 'yy'"), df, 0.2),
        ToxicityModel.score,
    ),
    "language": (LanguageIdentifier.fit, LanguageIdentifier.identify),
    "no_language": (
        lambda df: LanguageIdentifier.fit(df.limit(0)),
        LanguageIdentifier.identify,
    ),
    "kneser_ney": (KneserNeyModel.fit, KneserNeyModel.perplexity),
    "context_mixing": (ContextMixer.fit, ContextMixer.score),
}


@pytest.mark.parametrize("name", MODELS)
def test_save_load_round_trip_preserves_results(spark, tmp_path, name):
    texts = [generate_text(seed, 40, "xx" if seed % 5 else "yy") for seed in range(100)]
    docs_df = (
        documents(spark, texts)
        .selectExpr("*", "if(doc_id % 5 > 0, 'xx', 'yy') AS lang")
        .coalesce(2)
    )
    fit, predict = MODELS[name]
    model = fit(docs_df)
    model.save(spark, str(tmp_path))
    assert_same_rows(
        predict(type(model).load(spark, str(tmp_path)), docs_df),
        predict(model, docs_df),
        tolerance=0,
    )
