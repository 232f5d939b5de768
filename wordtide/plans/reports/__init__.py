"""Jobs that count words and publish ``rank:word,cnt`` report files."""
