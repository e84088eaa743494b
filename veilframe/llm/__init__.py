"""Operators that turn a raw text corpus into training data for language models.

:mod:`veilframe.llm.jobs` applies each operator to a directory of tables. Nothing else in the library imports this package.

All operators handle edge cases consistently:

* They read only the specified columns, so other columns cannot cause name collisions.
* Null text is treated as an empty string, text is never truncated, and an empty table produces an empty result.
* Row-level operators (PII, language, tokens, URLs, scores) return one row per input row, even if its id is null or
  duplicated.
* Operators that compare documents (deduplication, decontamination, search) identify them by an integer id. Rows with
  the same id are treated as one document, using the maximum text value. Rows with a null id are ignored.

Most operators scan their input several times, so pass a materialized table rather than an expensive query.
"""
