"""Toxicity scores: logistic regression on hashed words, word pairs and skip-grams.

Beginnings of words count too: few labels show every form of a word.  The
strong L1 term leaves a few hundred weights, small enough to send to every task.
"""

from downline.llm.classifier import TextClassifier
from downline.llm.ftrl import FtrlSettings
from downline.llm.ngrams import NgramSpace

TOXICITY = TextClassifier(NgramSpace(bits=18, gaps=(1, 2), stem=5), FtrlSettings(alpha=1.0, l1=8.0, epochs=2))

# Texts that score this much or more are toxic.
TOXIC_FROM = 0.3
