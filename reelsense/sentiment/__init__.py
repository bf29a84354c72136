"""Review sentiment: corpus loading, tokens, TF-IDF and a linear SVM with MLlib."""
