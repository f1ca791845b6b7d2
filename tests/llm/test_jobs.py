"""The jobs' summary columns, derived anew from the tables."""

from __future__ import annotations

import os
from hashlib import sha256

import pytest

from edrlens.llm import jobs


def digest(spans):
    return sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()).hexdigest()


def test_every_document_has_a_language_and_a_class(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert jobs.document_languages(spark, sf0001).where("score between 0 and 1").count() == documents
    assert jobs.near_duplicate_classes(spark, sf0001).count() == documents
