"""Models trained on word counts: date prediction, themes, topics and word vectors."""
