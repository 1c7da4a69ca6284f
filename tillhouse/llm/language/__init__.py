"""Language identification using a calibrated, sparse linear model on character n-grams."""

from tillhouse.llm.language.identify import (
    UNDETERMINED,
    LanguageModel,
    fit_language_model,
    identify_languages,
    keep_identified,
    language_predictions,
)

__all__ = [
    "UNDETERMINED",
    "LanguageModel",
    "fit_language_model",
    "identify_languages",
    "keep_identified",
    "language_predictions",
]
