"""lexalign: find labelled phrases in large collections of report text with Spark.

The library splits reports into sentences, weights sentences and phrases by TF-IDF, joins them on
exact cosine similarity above a threshold, and returns each match with its label, score, source
report and neighbouring sentences.  Every operator is a function from DataFrames to DataFrames;
file formats, change feeds and streams are handled at the edges.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
