"""Quality scores: logistic regression on hashed words and word pairs."""

from downline.llm.classifier import TextClassifier
from downline.llm.ftrl import FtrlSettings
from downline.llm.ngrams import NgramSpace

QUALITY = TextClassifier(NgramSpace(bits=18, gaps=(1,)), FtrlSettings(alpha=0.3, l1=1.0, epochs=2))
