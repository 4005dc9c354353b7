"""DataFrame transformations and the small fitted models that they produce."""
