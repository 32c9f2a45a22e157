"""markloom: Spark jobs that turn dumps of source files into corpora of markup documents.

The package finds and classifies DITA, DocBook, JATS, TEI and HTML documents in
Parquet shards of a source-code dataset, selects READMEs, profiles a corpus
(duplicates, sizes, tag frequencies), converts DITA topics to Markdown and HTML5,
and derives simplified HTML and reproducibly styled "messy" Markdown for
training automatic-markup models.  Every job is a ``DataFrame -> DataFrame``
function; failures stay rows that can be queried.
"""

__version__ = "0.1.0"
