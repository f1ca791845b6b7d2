"""Operations for preparing language-model training corpora.

Every operator takes DataFrames and returns DataFrames. None of them changes a table it
reads, and the rest of the library does not depend on this package.
"""
