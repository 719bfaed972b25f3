"""DataFrame -> DataFrame steps.

``pages`` (current versions, validation, rule dispatch), ``html_articles`` (the article scan),
``extract`` (headline rows), ``fetch`` (downloads and their outcomes), ``training`` (training
rows), ``features`` and ``classify`` (MLlib text features and classifier), ``reports``
(grouped reports).
"""
