SELECT * FROM offer_features
